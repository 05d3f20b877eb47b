-- The bands, each from its lower bound up to but not including its upper bound.
SELECT *
FROM (VALUES ('-inf'::DOUBLE, 25::DOUBLE, 'Extreme Fear', '#dc2626'),
             (25, 45, 'Fear', '#ea580c'),
             (45, 56, 'Neutral', '#ca8a04'),
             (56, 76, 'Greed', '#16a34a'),
             (76, 'inf', 'Extreme Greed', '#15803d')) AS bands (band_from, band_until, label, color)

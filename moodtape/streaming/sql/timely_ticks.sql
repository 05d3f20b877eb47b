-- uses: usable_ticks
SELECT * FROM usable_ticks WHERE received_at <= quoted_at + INTERVAL 168 HOUR

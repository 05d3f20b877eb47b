-- uses: payload_records
SELECT * FROM payload_records WHERE date IS NOT NULL AND value IS NOT NULL

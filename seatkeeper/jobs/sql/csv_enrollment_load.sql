-- uses: loaded_records
SELECT * EXCLUDE (sent_at) FROM loaded_records

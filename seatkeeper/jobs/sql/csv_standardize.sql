-- uses: raw_records, raw_headers
WITH padded AS (
    SELECT file_id, record_no,
           [CASE WHEN record_no = 0 THEN names[i] ELSE coalesce(cells[i], '') END
            FOR i IN generate_series(1, len(names))] AS texts
    FROM raw_records JOIN raw_headers USING (file_id)
)
SELECT file_id, record_no,
       array_to_string([CASE WHEN regexp_matches(text, '[|"\r\n]') THEN '"' || replace(text, '"', '""') || '"'
                             ELSE text END FOR text IN texts], '|') AS line
FROM padded

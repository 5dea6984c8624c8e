-- uses: raw_files, raw_headers, raw_records
WITH shapes AS (
    SELECT file_id, lacking, count(*) - 1 AS n_records, count(*) FILTER (len(fields) < len(names)) AS n_short,
           count(*) FILTER (len(fields) > len(names)) AS n_long
    FROM raw_records JOIN raw_headers USING (file_id) GROUP BY ALL
)
SELECT file_id,
       CASE WHEN len(records) = 0 THEN 'empty' WHEN sep IS NULL THEN 'no_delimiter'
            WHEN len(lacking) > 0 THEN 'missing_columns' ELSE 'loaded' END AS status,
       CASE WHEN len(lacking) > 0 THEN array_to_string(lacking, ',') END AS missing,
       n_records, n_short, n_long, nullif(min(file_id) OVER (PARTITION BY content), file_id) AS copy_of
FROM raw_files LEFT JOIN shapes USING (file_id)

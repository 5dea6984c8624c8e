-- uses: raw_files
WITH numbered AS (
    SELECT file_id, sent_at, sep, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS record
    FROM raw_files WHERE sep IS NOT NULL
)
SELECT file_id, sent_at, record_no,
       [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(sep || record, '[' || sep || ']((?:"[^"]*"|[^"' || sep || '])*)', 1)] AS fields,
       [CASE WHEN field NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
                                '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN field END
        FOR field IN fields] AS cells
FROM numbered

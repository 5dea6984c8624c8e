-- uses: raw_files, raw_headers
SELECT file_id, sep AS delimiter, len(names)::INT AS n_columns, names AS column_names
FROM raw_files LEFT JOIN raw_headers USING (file_id)

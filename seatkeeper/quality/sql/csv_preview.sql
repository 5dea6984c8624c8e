-- uses: raw_headers, raw_records
SELECT h.file_id, position, names[position] AS column_name, cells[position] AS first_value
FROM (SELECT *, unnest([1, 2, 3]) AS position FROM raw_headers) h
LEFT JOIN raw_records r ON r.file_id = h.file_id AND record_no = 1
WHERE position <= len(names)

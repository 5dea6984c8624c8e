-- uses: raw_headers, raw_records
WITH cells AS (
    SELECT h.file_id, position, names[position] AS column_name, record_no, cells[position] AS cell
    FROM (SELECT *, generate_subscripts(names, 1)::INT AS position FROM raw_headers) h
    LEFT JOIN raw_records r ON r.file_id = h.file_id AND record_no > 0
)
SELECT file_id, position, column_name,
       CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN count(try_cast(regexp_extract(cell, '^ *([+-]?\d+) *$', 1) AS BIGINT)) = count(cell) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')) THEN 'number'
            ELSE 'text' END AS inferred_type,
       count(cell) AS n_values, count(record_no) - count(cell) AS n_null
FROM cells GROUP BY file_id, position, column_name

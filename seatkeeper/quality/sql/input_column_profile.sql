WITH inputs AS (
    SELECT table_name, column_name, data_type = 'BIGINT' AS is_integer FROM information_schema.columns
    WHERE table_name IN ('enrollments', 'course_lines', 'declaration_log', 'course_catalog', 'annexes', 'schools',
                         'level_codes', 'mergers', 'supplied_offer')
), records AS (
    SELECT 'enrollments' AS table_name, to_json(t) AS record FROM enrollments t
    UNION ALL SELECT 'course_lines', to_json(t) FROM course_lines t
    UNION ALL SELECT 'declaration_log', to_json(t) FROM declaration_log t
    UNION ALL SELECT 'course_catalog', to_json(t) FROM course_catalog t
    UNION ALL SELECT 'annexes', to_json(t) FROM annexes t
    UNION ALL SELECT 'schools', to_json(t) FROM schools t
    UNION ALL SELECT 'level_codes', to_json(t) FROM level_codes t
    UNION ALL SELECT 'mergers', to_json(t) FROM mergers t
    UNION ALL SELECT 'supplied_offer', to_json(t) FROM supplied_offer t
), cells AS (
    SELECT *, json_extract_string(record, column_name) AS cell FROM inputs LEFT JOIN records USING (table_name)
)
SELECT table_name, column_name, count(record) AS n_rows, count(record) - count(cell) AS n_null,
       count(DISTINCT cell) AS n_distinct,
       min(CASE WHEN is_integer THEN cell::BIGINT END) AS min_value,
       max(CASE WHEN is_integer THEN cell::BIGINT END) AS max_value,
       max(CASE WHEN NOT is_integer THEN length(cell) END) AS max_length
FROM cells GROUP BY table_name, column_name

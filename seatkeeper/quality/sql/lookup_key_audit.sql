-- uses: lookup_keys
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS n_rows, count(n) AS n_keys,
       count(*) FILTER (n > 1) AS n_repeated_keys, n_rows - n_keys AS n_surplus_rows,
       guarded AND n_repeated_keys > 0 AS stops_job
FROM (VALUES ('annexes', true), ('schools', true), ('level_codes', true), ('course_catalog', true),
             ('mergers', false), ('supplied_offer', false)) AS lookups(table_name, guarded)
LEFT JOIN (SELECT table_name, count(*) AS n FROM lookup_keys GROUP BY table_name, key) USING (table_name)
GROUP BY table_name, guarded

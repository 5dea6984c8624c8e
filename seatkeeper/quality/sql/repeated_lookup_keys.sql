-- uses: lookup_keys
SELECT table_name, key, count(*) AS n_rows FROM lookup_keys GROUP BY ALL HAVING count(*) > 1

-- uses: merger_paths
WITH absorbed AS (SELECT rbd, bool_or(reached = rbd) AS in_cycle FROM merger_paths GROUP BY rbd),
endings AS (SELECT * FROM merger_paths WHERE reached NOT IN (SELECT rbd FROM absorbed))
SELECT rbd, reached AS final_rbd, hops, in_cycle FROM absorbed LEFT JOIN endings USING (rbd)

-- uses: typed_records, candidates
SELECT cod_region, count(*) AS n_raw, count(*) FILTER (active AND regular) AS n_active_regular,
       count(*) FILTER (eligible) AS n_eligible, coalesce(sum(n), 0)::BIGINT AS n_candidates
FROM typed_records LEFT JOIN (SELECT src_order, count(*) AS n FROM candidates GROUP BY src_order) USING (src_order)
GROUP BY cod_region

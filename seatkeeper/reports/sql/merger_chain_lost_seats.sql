-- uses: typed_records, winners, merger_paths
SELECT sal_run, r.rbd, reached AS rbd_2019, cod_nivel_2019, hops
FROM typed_records r
JOIN merger_paths p ON p.rbd = r.rbd AND reached <> r.rbd AND hops >= 2
JOIN supplied_offer o ON o.rbd = reached AND o.cod_nivel = cod_nivel_2019
WHERE eligible AND sal_run IS NOT NULL AND NOT EXISTS (FROM winners w WHERE w.sal_run = r.sal_run)
QUALIFY row_number() OVER (PARTITION BY sal_run ORDER BY joined DESC NULLS LAST, hops, reached DESC, src_order) = 1

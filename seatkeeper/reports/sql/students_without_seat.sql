-- uses: typed_records, enrollment_outcomes, winners
SELECT r.sal_run, src_order, r.rbd, cod_nivel, outcome AS reason, count(*) OVER (PARTITION BY r.sal_run) AS n_records
FROM typed_records r JOIN enrollment_outcomes USING (src_order)
WHERE r.sal_run IS NOT NULL AND NOT EXISTS (FROM winners w WHERE w.sal_run = r.sal_run)
QUALIFY row_number() OVER (PARTITION BY r.sal_run ORDER BY stage DESC, joined DESC NULLS LAST, src_order) = 1

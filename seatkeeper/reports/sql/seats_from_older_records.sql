-- uses: winners, typed_records
SELECT sal_run, w.rbd_2019, w.cod_nivel_2019, w.joined AS seat_joined, r.rbd AS newest_rbd, r.joined AS newest_joined
FROM winners w JOIN typed_records r USING (sal_run)
WHERE r.eligible AND r.joined > coalesce(w.joined, DATE '-infinity')
QUALIFY row_number() OVER (PARTITION BY sal_run ORDER BY r.joined DESC, r.src_order) = 1

-- uses: typed_records
SELECT r.*, coalesce(rbd_principal, r.rbd) AS rbd_2019, m.rbd IS NOT NULL AS merged
FROM typed_records r LEFT JOIN mergers m ON m.rbd = r.rbd
WHERE eligible

-- uses: continuing_records
SELECT * EXCLUDE (n_candidates) FROM continuing_records
ORDER BY sal_run NULLS LAST, joined DESC NULLS LAST, rbd_2019 DESC, src_order

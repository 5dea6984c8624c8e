-- uses: destinations
SELECT *, row_number() OVER (PARTITION BY sal_run ORDER BY joined DESC NULLS LAST, rbd_2019 DESC, src_order) AS choice
FROM destinations d
WHERE EXISTS (FROM supplied_offer o WHERE o.rbd = d.rbd_2019 AND o.cod_nivel = d.cod_nivel_2019)

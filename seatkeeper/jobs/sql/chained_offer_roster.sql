-- uses: destinations, course_offer
SELECT sal_run, rbd_2019, cod_nivel_2019
FROM destinations d
WHERE EXISTS (FROM course_offer o WHERE o.rbd = d.rbd_2019 AND o.cod_nivel = d.cod_nivel_2019)
QUALIFY row_number() OVER (PARTITION BY sal_run ORDER BY joined DESC NULLS LAST, rbd_2019 DESC, src_order) = 1

-- uses: preenrollment_roster, chained_offer_roster
SELECT coalesce(o.sal_run, n.sal_run) AS sal_run,
       CASE WHEN o.rbd_2019 IS NULL THEN 'insert' WHEN n.rbd_2019 IS NULL THEN 'delete' ELSE 'update' END AS change,
       o.rbd_2019 AS old_rbd, o.cod_nivel_2019 AS old_nivel, n.rbd_2019, n.cod_nivel_2019
FROM preenrollment_roster o FULL JOIN chained_offer_roster n ON o.sal_run IS NOT DISTINCT FROM n.sal_run
WHERE o.rbd_2019 IS DISTINCT FROM n.rbd_2019 OR o.cod_nivel_2019 IS DISTINCT FROM n.cod_nivel_2019

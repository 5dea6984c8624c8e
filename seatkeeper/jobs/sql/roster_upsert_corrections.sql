-- uses: enrollment_corrections_merge, preenrollment_roster
WITH dates AS (
    SELECT DISTINCT text, try_strptime(text, '%Y-%m-%d')::DATE AS day
    FROM (SELECT unnest([fecha_incorporacion, fecha_retiro, sal_fec_nac]) AS text FROM enrollment_corrections_merge)
    WHERE regexp_full_match(text, '\d{4}-\d{1,2}-\d{1,2}') AND day BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
), eligible AS (
    SELECT sal_run, src_order, e.rbd, j.day AS joined,
           coalesce(rbd_principal, e.rbd) AS rbd_2019, cod_nivel + 1 AS cod_nivel_2019
    FROM enrollment_corrections_merge e
    JOIN level_codes USING (cod_ens, cod_gra)
    JOIN dates b ON b.text = sal_fec_nac
    LEFT JOIN dates j ON j.text = fecha_incorporacion
    LEFT JOIN dates w ON w.text = fecha_retiro
    LEFT JOIN mergers m ON m.rbd = e.rbd
    WHERE w.day IS NULL AND b.day <= DATE '2015-03-31' AND cod_nivel >= -1
      AND cod_ens IN (10, 110, 310, 410, 510, 610, 710, 810, 910)
), corrected AS (
    SELECT * FROM eligible d
    WHERE EXISTS (FROM supplied_offer o WHERE o.rbd = d.rbd_2019 AND o.cod_nivel = d.cod_nivel_2019)
    QUALIFY row_number() OVER (
        PARTITION BY sal_run ORDER BY joined DESC NULLS LAST, rbd_2019 DESC, src_order NULLS LAST, rbd) = 1
)
SELECT coalesce(o.sal_run, n.sal_run) AS sal_run,
       CASE WHEN o.rbd_2019 IS NULL THEN 'insert'
            WHEN n.rbd_2019 IS NULL THEN 'delete'
            WHEN o.rbd_2019 = n.rbd_2019 AND o.cod_nivel_2019 = n.cod_nivel_2019 THEN 'same'
            ELSE 'update' END AS change,
       o.rbd_2019 AS old_rbd, o.cod_nivel_2019 AS old_nivel, n.rbd_2019, n.cod_nivel_2019
FROM preenrollment_roster o FULL JOIN corrected n ON o.sal_run IS NOT DISTINCT FROM n.sal_run

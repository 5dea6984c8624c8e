-- uses: preenrollment_roster
WITH dates AS (
    SELECT DISTINCT text, trim(text, ' ') AS bare,
           CASE WHEN regexp_full_match(bare, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(bare, '%Y-%m-%d')
                WHEN regexp_full_match(bare, '\d\d/\d\d/\d{4}') THEN try_strptime(bare, '%d/%m/%Y')
                WHEN regexp_full_match(bare, '\d{8}') THEN try_strptime(bare, '%Y%m%d')
                WHEN regexp_matches(bare, '^\d{4}-\d\d-\d\d ') THEN try_strptime(bare[:10], '%Y-%m-%d')
           END::DATE AS day
    FROM (SELECT unnest([fecha_incorporacion, fecha_retiro, sal_fec_nac]) AS text FROM enrollments)
    WHERE day BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
), repaired AS (
    SELECT sal_run, o.rbd AS repaired_rbd, o.cod_nivel AS repaired_nivel
    FROM enrollments e
    JOIN level_codes l USING (cod_ens, cod_gra)
    JOIN dates b ON b.text = sal_fec_nac
    LEFT JOIN dates j ON j.text = fecha_incorporacion
    LEFT JOIN dates w ON w.text = fecha_retiro
    LEFT JOIN mergers m ON m.rbd = e.rbd
    JOIN supplied_offer o ON o.rbd = coalesce(rbd_principal, e.rbd) AND o.cod_nivel = l.cod_nivel + 1
    WHERE w.day IS NULL AND b.day <= DATE '2015-03-31' AND l.cod_nivel >= -1
      AND cod_ens IN (10, 110, 310, 410, 510, 610, 710, 810, 910)
    QUALIFY row_number() OVER (PARTITION BY sal_run ORDER BY j.day DESC NULLS LAST, o.rbd DESC, src_order) = 1
)
SELECT coalesce(s.sal_run, r.sal_run) AS sal_run,
       CASE WHEN rbd_2019 IS NULL THEN 'gained' WHEN repaired_rbd IS NULL THEN 'lost' ELSE 'moved' END AS change,
       rbd_2019 AS strict_rbd, cod_nivel_2019 AS strict_nivel, repaired_rbd, repaired_nivel
FROM preenrollment_roster s FULL JOIN repaired r ON s.sal_run IS NOT DISTINCT FROM r.sal_run
WHERE rbd_2019 IS DISTINCT FROM repaired_rbd OR cod_nivel_2019 IS DISTINCT FROM repaired_nivel

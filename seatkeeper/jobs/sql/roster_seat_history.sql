-- uses: loaded_records
WITH days AS (
    SELECT DATE '0001-01-01' AS day UNION SELECT sent_at::DATE FROM loaded_records
), corrections AS (
    SELECT day, sal_run, rbd, fecha_incorporacion, fecha_retiro, cod_ens, cod_gra, sal_fec_nac
    FROM days JOIN loaded_records ON sent_at::DATE <= day WHERE sal_run IS NOT NULL AND rbd IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY day, sal_run, rbd ORDER BY sent_at DESC, file_id DESC, record_no DESC) = 1
), records AS (
    SELECT src_order, c.* FROM corrections c LEFT JOIN enrollments USING (sal_run, rbd)
    UNION ALL
    SELECT src_order, day, sal_run, rbd, fecha_incorporacion, fecha_retiro, cod_ens, cod_gra, sal_fec_nac
    FROM (FROM days, enrollments) ANTI JOIN corrections USING (day, sal_run, rbd)
), dates AS (
    SELECT text, try_strptime(text, '%Y-%m-%d')::DATE AS parsed
    FROM (SELECT DISTINCT unnest([fecha_incorporacion, fecha_retiro, sal_fec_nac]) AS text FROM records)
    WHERE regexp_full_match(text, '\d{4}-\d{1,2}-\d{1,2}') AND parsed BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
), eligible AS (
    SELECT day, sal_run, src_order, e.rbd, j.parsed AS joined,
           coalesce(rbd_principal, e.rbd) AS rbd_2019, cod_nivel + 1 AS cod_nivel_2019
    FROM records e
    JOIN level_codes USING (cod_ens, cod_gra)
    JOIN dates b ON b.text = sal_fec_nac
    LEFT JOIN dates j ON j.text = fecha_incorporacion
    LEFT JOIN dates w ON w.text = fecha_retiro
    LEFT JOIN mergers m ON m.rbd = e.rbd
    WHERE w.parsed IS NULL AND b.parsed <= DATE '2015-03-31' AND cod_nivel >= -1
      AND cod_ens IN (10, 110, 310, 410, 510, 610, 710, 810, 910)
), rosters AS (
    SELECT day, sal_run, rbd_2019, cod_nivel_2019 FROM eligible d
    WHERE EXISTS (FROM supplied_offer o WHERE o.rbd = d.rbd_2019 AND o.cod_nivel = d.cod_nivel_2019)
    QUALIFY row_number() OVER (
        PARTITION BY day, sal_run ORDER BY joined DESC NULLS LAST, rbd_2019 DESC, src_order NULLS LAST, rbd) = 1
), calendar AS (
    SELECT day, row_number() OVER (ORDER BY day) AS day_no, lead(day) OVER (ORDER BY day) AS next_day FROM days
), islands AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY sal_run, rbd_2019, cod_nivel_2019 ORDER BY day) AS island
    FROM rosters JOIN calendar USING (day)
)
SELECT sal_run, row_number() OVER (PARTITION BY sal_run ORDER BY min(day)) AS period_no, rbd_2019, cod_nivel_2019,
       nullif(min(day), DATE '0001-01-01') AS valid_from, last(next_day ORDER BY day) AS valid_until
FROM islands GROUP BY sal_run, rbd_2019, cod_nivel_2019, island

-- uses: typed_records
WITH otherwise_seated AS (
    SELECT sal_run, born
    FROM typed_records r LEFT JOIN mergers m ON m.rbd = r.rbd
    JOIN supplied_offer o ON o.rbd = coalesce(rbd_principal, r.rbd) AND o.cod_nivel = cod_nivel_2019
    WHERE active AND regular AND r.cod_nivel >= -1
), sizes AS (
    SELECT cutoff, count(DISTINCT [sal_run]) FILTER (born IS NOT NULL) AS n_students
    FROM (SELECT last_day(DATE '2018-12-01' + to_months(n::INT)) AS cutoff FROM range(7) AS months(n))
    LEFT JOIN otherwise_seated ON born <= cutoff - INTERVAL 4 YEAR
    GROUP BY cutoff
)
SELECT *, n_students - (SELECT n_students FROM sizes WHERE cutoff = DATE '2019-03-31') AS difference FROM sizes

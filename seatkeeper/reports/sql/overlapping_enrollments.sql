-- uses: typed_records
WITH several AS (
    SELECT * FROM typed_records WHERE sal_run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY sal_run) > 1
), shared_days AS (
    SELECT sal_run, day, count(DISTINCT rbd) AS n_schools
    FROM several
    JOIN (SELECT DATE '2018-01-01' + n::INT AS day FROM range(365) AS days(n))
      ON joined <= day AND day < coalesce(withdrawn, DATE '2019-01-01')
    GROUP BY sal_run, day HAVING n_schools > 1
)
SELECT sal_run, count(*) AS n_days, min(day) AS first_day, max(day) AS last_day, max(n_schools) AS max_schools
FROM shared_days GROUP BY sal_run

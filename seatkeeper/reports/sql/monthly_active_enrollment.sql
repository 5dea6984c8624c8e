-- uses: typed_records
WITH months AS (
    SELECT *, unnest([last_day(make_date(2018, month, 1)) FOR month IN range(1, 13)]) AS month_end
    FROM typed_records WHERE regular AND joined IS NOT NULL
), states AS (
    SELECT *, joined <= month_end AND (withdrawn IS NULL OR withdrawn > month_end) AS is_open FROM months
)
SELECT cod_region, month_end, count(*) FILTER (is_open) AS n_records,
       count(DISTINCT sal_run) FILTER (is_open) AS n_students
FROM states GROUP BY cod_region, month_end

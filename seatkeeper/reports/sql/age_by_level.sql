-- uses: winners
WITH usual AS (
    SELECT cod_nivel_2019, age_2019 AS usual_age FROM winners GROUP BY cod_nivel_2019, age_2019
    QUALIFY row_number() OVER (PARTITION BY cod_nivel_2019 ORDER BY count(*) DESC, age_2019) = 1
)
SELECT cod_nivel_2019, count(*) AS n_students, min(age_2019) AS min_age, max(age_2019) AS max_age,
       avg(age_2019) AS mean_age, list(age_2019 ORDER BY age_2019)[(count(*) + 1) // 2] AS median_age, usual_age,
       count(*) FILTER (age_2019 >= usual_age + 2) AS n_over_age
FROM winners JOIN usual USING (cod_nivel_2019)
GROUP BY cod_nivel_2019, usual_age

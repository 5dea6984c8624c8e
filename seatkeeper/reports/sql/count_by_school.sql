-- uses: winners
SELECT rbd_2019, count(*) AS n_students, row_number() OVER (ORDER BY count(*) DESC, rbd_2019) AS position
FROM winners GROUP BY rbd_2019

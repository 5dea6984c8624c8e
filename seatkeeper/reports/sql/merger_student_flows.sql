-- uses: winners
SELECT rbd, rbd_2019, count(*) AS n_students,
       min(cod_nivel_2019) AS lowest_level, max(cod_nivel_2019) AS highest_level,
       count(*) / sum(count(*)) OVER (PARTITION BY rbd_2019) AS share_of_receiver
FROM winners GROUP BY rbd, rbd_2019
QUALIFY rbd <> rbd_2019

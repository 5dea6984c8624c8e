-- uses: course_offer, winners
WITH supply AS (SELECT rbd, cod_nivel, sum(total_cupos)::BIGINT AS offered FROM course_offer GROUP BY ALL),
demand AS (SELECT rbd_2019 AS rbd, cod_nivel_2019 AS cod_nivel, count(*) AS held FROM winners GROUP BY ALL)
SELECT rbd, cod_nivel, coalesce(offered, 0) AS seats, coalesce(held, 0) AS guaranteed,
       greatest(seats - guaranteed, 0) AS vacancies, greatest(guaranteed - seats, 0) AS overbooked
FROM supply FULL JOIN demand USING (rbd, cod_nivel)

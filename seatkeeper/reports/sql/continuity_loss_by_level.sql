-- uses: destinations
WITH records AS (
    SELECT d.cod_nivel,
           CASE WHEN bool_or(o.cod_nivel = cod_nivel_2019) THEN 'continuing'
                WHEN bool_or(o.cod_nivel > cod_nivel_2019) THEN 'gap'
                WHEN bool_or(o.cod_nivel < cod_nivel_2019) THEN 'last'
                ELSE 'none' END AS fate
    FROM destinations d LEFT JOIN supplied_offer o ON o.rbd = rbd_2019
    GROUP BY src_order, d.cod_nivel
)
SELECT cod_nivel, count(*) AS n_eligible, count(*) FILTER (fate = 'continuing') AS n_continuing,
       count(*) FILTER (fate = 'gap') AS n_level_gap, count(*) FILTER (fate = 'last') AS n_last_level,
       count(*) FILTER (fate = 'none') AS n_no_offer, count(*) FILTER (fate <> 'continuing') / count(*) AS loss_rate
FROM records GROUP BY cod_nivel

-- uses: students_without_seat, school_regions
SELECT cod_region, row_number() OVER (PARTITION BY cod_region ORDER BY count(*) DESC, rbd)::INT AS position,
       rbd, count(*) AS n_displaced, count(*) / sum(count(*)) OVER (PARTITION BY cod_region) AS region_share
FROM students_without_seat LEFT JOIN school_regions USING (rbd)
WHERE reason = 'no_offer' AND cod_nivel < 12
GROUP BY cod_region, rbd
QUALIFY position <= 10

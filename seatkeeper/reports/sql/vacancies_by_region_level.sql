-- uses: seat_balance, students_without_seat, school_regions
SELECT cod_region, cod_nivel, sum(free)::BIGINT AS vacancies, sum(short)::BIGINT AS overbooked,
       sum(displaced)::BIGINT AS n_displaced, greatest(n_displaced - vacancies, 0) AS shortfall
FROM (
    SELECT rbd, cod_nivel, vacancies AS free, overbooked AS short, 0 AS displaced FROM seat_balance
    UNION ALL
    SELECT rbd, cod_nivel + 1, 0, 0, 1 FROM students_without_seat WHERE reason = 'no_offer' AND cod_nivel < 12
) LEFT JOIN school_regions USING (rbd)
GROUP BY cod_region, cod_nivel

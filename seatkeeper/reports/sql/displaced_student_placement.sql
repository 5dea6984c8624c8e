-- uses: students_without_seat, seat_balance, school_regions
WITH queue AS (
    SELECT sal_run, rbd, cod_region, cod_nivel + 1 AS next_level,
           row_number() OVER (PARTITION BY cod_region, cod_nivel ORDER BY md5(sal_run::VARCHAR), sal_run) AS queue_no
    FROM students_without_seat LEFT JOIN school_regions USING (rbd)
    WHERE reason = 'no_offer' AND cod_nivel < 12
), free AS (
    SELECT *, sum(vacancies) OVER (PARTITION BY cod_region, cod_nivel ORDER BY vacancies DESC, rbd DESC) AS last_seat
    FROM seat_balance JOIN school_regions USING (rbd) WHERE vacancies > 0
)
SELECT sal_run, q.rbd, q.cod_region, next_level AS cod_nivel, queue_no, f.rbd AS proposed_rbd
FROM queue q
LEFT JOIN free f ON f.cod_region = q.cod_region AND f.cod_nivel = next_level
                AND queue_no BETWEEN last_seat - vacancies + 1 AND last_seat

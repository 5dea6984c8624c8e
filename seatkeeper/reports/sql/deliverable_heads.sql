-- uses: course_offer, roster_head
SELECT 'offer' AS deliverable, row_number() OVER (ORDER BY rbd, cod_curso, cod_nivel)::INT AS position,
       NULL::BIGINT AS sal_run, rbd, cod_nivel, cod_curso, total_cupos
FROM course_offer QUALIFY position <= 5
UNION ALL SELECT 'roster', position, sal_run, rbd_2019, cod_nivel_2019, NULL, NULL FROM roster_head

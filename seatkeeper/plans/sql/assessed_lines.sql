-- uses: keyed_lines, cleaned_catalog
SELECT l.*, cod_curso, cod_nivel,
       EXISTS (FROM declaration_log d WHERE d.id_log_cupo = l.id_log_cupo AND cargado_vitrina = 1) AS published,
       coalesce(seats > 0, false) AS has_seats,
       EXISTS (FROM schools s WHERE s.rbd = l.rbd) AS listed
FROM keyed_lines l
LEFT JOIN cleaned_catalog c
  ON [l.cod_gra, l.cod_ens, l.specialty, l.cod_sede, l.cod_genero, l.cod_jor]
     IS NOT DISTINCT FROM [c.cod_gra, c.cod_ens, c.specialty, c.cod_sede, c.cod_genero, c.cod_jor]

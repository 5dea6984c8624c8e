-- uses: winners, administration_names
SELECT administration, count(*) AS n_students, replace(format('{:,}', count(*)), ',', '.') AS n_text,
       row_number() OVER (ORDER BY count(*) DESC, administration)::INT AS position
FROM winners JOIN administration_names USING (tipo_dependencia)
GROUP BY administration

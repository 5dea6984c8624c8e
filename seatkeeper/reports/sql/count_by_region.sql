-- uses: winners, region_names
SELECT cod_region, region, count(*) AS n_students, replace(format('{:,}', count(*)), ',', '.') AS n_text,
       row_number() OVER (ORDER BY count(*) DESC, cod_region)::INT AS position
FROM winners LEFT JOIN region_names USING (cod_region)
WHERE cod_region IS NOT NULL
GROUP BY cod_region, region

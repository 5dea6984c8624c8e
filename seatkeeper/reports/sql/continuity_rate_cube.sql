-- uses: typed_records, winners, administration_names
SELECT grouping(cod_region, administration, cod_nivel)::INT AS rolled_up, cod_region, administration, cod_nivel,
       count(*) AS n_records, count(*) FILTER (eligible) AS n_eligible, count(choice) AS n_seated,
       count(choice) / count(*) AS seated_rate
FROM typed_records
LEFT JOIN administration_names USING (tipo_dependencia)
LEFT JOIN (SELECT src_order, choice FROM winners) USING (src_order)
GROUP BY CUBE (cod_region, administration, cod_nivel)
HAVING count(*) > 0

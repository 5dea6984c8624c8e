-- uses: cleaned_catalog
SELECT 'annexes' AS table_name, to_json({id_sede_anexo: id_anexo})::VARCHAR AS key FROM annexes
UNION ALL SELECT 'schools', to_json(struct_pack(rbd))::VARCHAR FROM schools
UNION ALL SELECT 'level_codes', to_json(struct_pack(cod_ens, cod_gra))::VARCHAR FROM level_codes
UNION ALL SELECT 'mergers', to_json(struct_pack(rbd))::VARCHAR FROM mergers
UNION ALL SELECT 'supplied_offer', to_json(struct_pack(rbd, cod_nivel))::VARCHAR FROM supplied_offer
UNION ALL
SELECT 'course_catalog', to_json(struct_pack(cod_gra, cod_ens, specialty, cod_sede, cod_genero, cod_jor))::VARCHAR
FROM cleaned_catalog

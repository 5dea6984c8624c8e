-- uses: roster_with_attributes, region_names, administration_names
SELECT r.*, region, administration
FROM roster_with_attributes r
LEFT JOIN region_names USING (cod_region)
LEFT JOIN administration_names USING (tipo_dependencia)

-- uses: count_by_region
SELECT position, cod_region, region, n_students FROM count_by_region WHERE position <= 5

-- uses: preenrollment_roster, school_level_spans
SELECT r.*, last_level, last_level - cod_nivel_2019 + 1 AS n_years, last_level >= 12 AS finishes_school
FROM preenrollment_roster r
JOIN school_level_spans ON rbd = rbd_2019 AND cod_nivel_2019 BETWEEN first_level AND last_level

-- uses: readable_numbers
SELECT c.*, coalesce(trunc(number), 0)::BIGINT AS specialty
FROM course_catalog c LEFT JOIN readable_numbers ON text = cod_esp

SELECT DISTINCT text, try_cast(text AS DOUBLE) AS number
FROM (SELECT unnest([cod_esp, total_cupos]) AS text FROM course_lines UNION SELECT cod_esp FROM course_catalog)
WHERE regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
  AND abs(number) <= 9223372036854775807::DOUBLE

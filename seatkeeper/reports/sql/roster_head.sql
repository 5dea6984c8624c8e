-- uses: preenrollment_roster
SELECT *, row_number() OVER (ORDER BY sal_run NULLS LAST)::INT AS position
FROM preenrollment_roster QUALIFY position <= 5

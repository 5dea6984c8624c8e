-- uses: course_offer, filter_funnel, count_by_region, count_by_administration
SELECT *, replace(format('{:,}', n), ',', '.') AS n_text
FROM (
    SELECT 'offer' AS report, 1 AS position, NULL AS label, count(*) AS n FROM course_offer
    UNION ALL SELECT 'funnel', stage, label, n_records FROM filter_funnel
    UNION ALL SELECT 'region', position, region, n_students FROM count_by_region
    UNION ALL SELECT 'administration', position, administration, n_students FROM count_by_administration
)

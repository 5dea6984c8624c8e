-- uses: typed_records, candidates
SELECT src_order, sal_run, rbd,
       CASE WHEN NOT active THEN 1
            WHEN NOT regular THEN 2
            WHEN born IS NULL THEN 3
            WHEN age_2019 < 4 THEN 4
            WHEN cod_nivel IS NULL THEN 5
            WHEN cod_nivel < -1 THEN 6
            WHEN best_choice IS NULL THEN 7
            WHEN best_choice > 1 THEN 8
            ELSE 9 END AS stage,
       ['withdrawn', 'not_regular', 'no_birth_date', 'too_young', 'no_level', 'level_too_low', 'no_offer',
        'superseded', 'seated'][stage] AS outcome
FROM typed_records
LEFT JOIN (SELECT src_order, min(choice) AS best_choice FROM candidates GROUP BY src_order) USING (src_order)

-- uses: typed_records, winners
SELECT rbd, count(withdrawn) / count(*) AS share_withdrawn, count(choice) / count(*) AS share_seated,
       count(*) FILTER (cod_nivel <= 0) / count(*) AS share_preschool,
       count(*) FILTER (cod_nivel >= 9) / count(*) AS share_secondary
FROM typed_records LEFT JOIN (SELECT src_order, choice FROM winners) USING (src_order)
GROUP BY rbd

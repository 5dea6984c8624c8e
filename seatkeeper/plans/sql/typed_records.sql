-- uses: readable_dates
SELECT e.*, j.day AS joined, w.day AS withdrawn, b.day AS born, cod_nivel, cod_nivel + 1 AS cod_nivel_2019,
       (2019 - year(b.day) - (month(b.day) > 3)::INT)::INT AS age_2019,
       w.day IS NULL AS active,
       coalesce(e.cod_ens IN (10, 110, 310, 410, 510, 610, 710, 810, 910), false) AS regular,
       coalesce(active AND regular AND age_2019 >= 4 AND cod_nivel >= -1, false) AS eligible
FROM enrollments e
LEFT JOIN level_codes USING (cod_ens, cod_gra)
LEFT JOIN readable_dates j ON j.text = fecha_incorporacion
LEFT JOIN readable_dates w ON w.text = fecha_retiro
LEFT JOIN readable_dates b ON b.text = sal_fec_nac

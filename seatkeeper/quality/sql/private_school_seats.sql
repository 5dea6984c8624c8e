-- uses: winners
SELECT rbd_2019, s.rbd IS NOT NULL AS listed, count(*) AS n_students,
       count(*) FILTER (tipo_dependencia = 4) AS n_private
FROM winners LEFT JOIN schools s ON s.rbd = rbd_2019
GROUP BY rbd_2019, listed HAVING n_private > 0 OR NOT listed

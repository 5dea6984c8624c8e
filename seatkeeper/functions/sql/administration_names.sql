SELECT *
FROM (VALUES (1, 'Municipal'), (2, 'Municipal'), (3, 'Part. Subvencionado'), (4, 'Part. Pagado'),
             (5, 'Adm. Delegada'), (6, 'Slep')
     ) AS names(tipo_dependencia, administration)

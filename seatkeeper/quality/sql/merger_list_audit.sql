WITH entries AS (
    SELECT rbd, nullif(rbd_principal, rbd) AS principal,
           EXISTS (FROM mergers n WHERE n.rbd = m.rbd_principal AND n.rbd <> n.rbd_principal) AS absorbed,
           EXISTS (FROM supplied_offer o WHERE o.rbd = m.rbd_principal AND cod_nivel IS NOT NULL) AS offers
    FROM mergers m WHERE rbd IS NOT NULL
)
SELECT rbd, count(*) AS n_rows, count(DISTINCT principal) AS n_principals, bool_or(principal IS NULL) AS keeps_itself,
       bool_or(principal IS NOT NULL AND absorbed) AS chained,
       bool_or(principal IS NOT NULL AND NOT offers) AS principal_without_offer,
       (SELECT count(*) FROM enrollments e WHERE e.rbd = entries.rbd) AS n_records
FROM entries GROUP BY rbd

WITH RECURSIVE links AS (SELECT DISTINCT rbd, rbd_principal FROM mergers WHERE rbd <> rbd_principal),
paths AS (
    SELECT rbd, rbd_principal AS reached, 1::BIGINT AS hops FROM links
    UNION
    SELECT p.rbd, rbd_principal, hops + 1 FROM paths p JOIN links l ON l.rbd = reached
    WHERE hops < (SELECT count(*) FROM links)
)
SELECT rbd, reached, min(hops) AS hops FROM paths GROUP BY rbd, reached

SELECT rbd, coalesce(rbd_principal, rbd) AS rbd_2019, count(*) AS n_rows FROM mergers GROUP BY ALL

-- uses: declared_seats
SELECT * FROM declared_seats WHERE seats > 0

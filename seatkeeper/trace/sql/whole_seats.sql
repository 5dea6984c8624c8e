-- uses: lines_with_seats
SELECT *, trunc(seats)::BIGINT AS offered_seats FROM lines_with_seats

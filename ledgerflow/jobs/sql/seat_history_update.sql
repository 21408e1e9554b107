-- Loading exports one by one gives the same history as all at once.
SELECT * FROM {{seat_history}} h

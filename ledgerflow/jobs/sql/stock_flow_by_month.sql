-- Done destination legs per month, product and movement type.
SELECT date_trunc('month', move_date)::DATE AS month, product_id, move_type, count(DISTINCT stock_move_id) AS moves,
       sum(quantity_signed) AS quantity, sum(value_signed) AS value
FROM {{stock_move_legs}} l
WHERE leg_role = 'dest' AND move_state = 'done'
GROUP BY 1, 2, 3

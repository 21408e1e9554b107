-- Done legs at internal locations summed per product and location.
SELECT l.product_id, l.location_id, sum(quantity_signed) AS on_hand, count(*) AS legs, max(move_date) AS last_move_date
FROM {{stock_move_legs}} l
JOIN erp_locations loc ON loc.location_id = l.location_id AND loc.usage = 'internal'
WHERE move_state = 'done'
GROUP BY 1, 2

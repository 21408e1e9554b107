SELECT state, count(*) AS rows FROM erp_stock_moves
WHERE state IS NOT NULL AND state NOT IN ('draft', 'waiting', 'confirmed', 'partially_available', 'assigned', 'done', 'cancel')
GROUP BY 1

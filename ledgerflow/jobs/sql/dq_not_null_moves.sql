-- Moves missing any required value, with missing column names in order.
SELECT stock_move_id, write_date, concat_ws(',', CASE WHEN quantity IS NULL THEN 'quantity' END,
       CASE WHEN is_done IS NULL THEN 'is_done' END, CASE WHEN product_id IS NULL THEN 'product_id' END,
       CASE WHEN location_id IS NULL THEN 'location_id' END, CASE WHEN location_dest_id IS NULL THEN 'location_dest_id' END) AS failed_columns
FROM erp_stock_moves
WHERE quantity IS NULL OR is_done IS NULL OR product_id IS NULL OR location_id IS NULL OR location_dest_id IS NULL

-- First promotion into an empty mirror: the latest staged row per id, its tombstone as deleted_at.
SELECT stock_move_id, product_id, location_id, location_dest_id, state, quantity, price_unit, date, write_date, company_id,
       _dlt_deleted_at AS deleted_at
FROM (SELECT *, row_number() OVER (PARTITION BY stock_move_id ORDER BY write_date DESC NULLS LAST,
       _dlt_deleted_at ASC NULLS FIRST, state, quantity, is_done, product_id, location_id, location_dest_id, price_unit,
       company_id, date, scrapped, is_inventory, origin_returned_move_id) AS rn FROM erp_stock_moves)
WHERE rn = 1

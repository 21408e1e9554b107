-- Ids of the deduplicated moves: first loaded at t1 when dated before 2026, else t2; tombstoned at t2 when not in the second snapshot.
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stock_move_id ORDER BY write_date DESC NULLS LAST,
       _dlt_deleted_at ASC NULLS FIRST, state, quantity, is_done, product_id, location_id, location_dest_id, price_unit,
       company_id, date, scrapped, is_inventory, origin_returned_move_id) AS rn FROM erp_stock_moves) WHERE rn = 1
)
SELECT stock_move_id, state, write_date,
       CASE WHEN date < TIMESTAMP '2026-01-01' THEN TIMESTAMP '2026-01-01' ELSE TIMESTAMP '2027-01-01' END AS first_loaded_at,
       CASE WHEN date >= TIMESTAMP '2025-07-01' THEN NULL ELSE TIMESTAMP '2027-01-01' END AS deleted_at
FROM d WHERE date < TIMESTAMP '2026-01-01' OR date >= TIMESTAMP '2025-07-01'

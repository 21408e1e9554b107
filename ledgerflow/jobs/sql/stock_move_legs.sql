-- Two signed legs per deduplicated live move, typed by the first matching rule.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stock_move_id ORDER BY write_date DESC NULLS LAST, _dlt_deleted_at ASC NULLS FIRST, state, quantity, is_done,
    product_id, location_id, location_dest_id, price_unit, company_id, date, scrapped, is_inventory, origin_returned_move_id) AS rn
  FROM erp_stock_moves
), moves AS (
  SELECT m.* EXCLUDE (rn), ls.usage AS su, ld.usage AS du
  FROM ranked m
  LEFT JOIN erp_locations ls ON ls.location_id = m.location_id
  LEFT JOIN erp_locations ld ON ld.location_id = m.location_dest_id
  WHERE m.rn = 1 AND m._dlt_deleted_at IS NULL AND (m.company_id IS NULL OR m.company_id <> 8)
    AND m.quantity IS NOT NULL AND m.is_done IS NOT NULL
), typed AS (
  SELECT *, CASE
      WHEN scrapped THEN 'scrap'
      WHEN is_inventory THEN 'inventory_adjustment'
      WHEN origin_returned_move_id IS NOT NULL THEN 'return'
      WHEN su = 'supplier' AND du = 'internal' THEN 'receipt'
      WHEN su = 'internal' AND du = 'customer' THEN 'delivery'
      WHEN su = 'internal' AND du = 'production' THEN 'manufacturing_consumption'
      WHEN su = 'production' AND du = 'internal' THEN 'manufacturing_output'
      WHEN su = 'internal' AND du = 'internal' THEN 'internal_transfer'
      ELSE 'other' END AS move_type
  FROM moves
)
SELECT stock_move_id, 'src' AS leg_role, product_id, location_id, -quantity AS quantity_signed,
       -quantity * price_unit AS value_signed, state AS move_state, is_done, move_type, CAST(date AS DATE) AS move_date
FROM typed
UNION ALL
SELECT stock_move_id, 'dest', product_id, location_dest_id, quantity, quantity * price_unit, state, is_done,
       move_type, CAST(date AS DATE)
FROM typed

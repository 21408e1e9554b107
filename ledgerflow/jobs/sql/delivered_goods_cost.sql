-- Completed deliveries, each with the product's latest priced receipt at or before it.
WITH moves AS (
  SELECT l.stock_move_id, l.product_id, l.quantity_signed AS quantity, l.move_type, m.date, m.price_unit
  FROM {{stock_move_legs}} l JOIN (
    SELECT * FROM erp_stock_moves QUALIFY row_number() OVER (PARTITION BY stock_move_id ORDER BY write_date DESC, _dlt_deleted_at NULLS FIRST) = 1
  ) m USING (stock_move_id) WHERE l.leg_role = 'dest' AND l.move_state = 'done'
)
SELECT d.stock_move_id, d.product_id, d.date AS delivered_at, d.quantity, r.stock_move_id AS receipt_move_id, r.price_unit AS unit_cost,
       d.quantity * r.price_unit AS total_cost
FROM moves d LEFT JOIN moves r ON r.product_id = d.product_id AND r.move_type = 'receipt' AND r.price_unit > 0 AND r.date <= d.date
WHERE d.move_type = 'delivery'
QUALIFY row_number() OVER (PARTITION BY d.stock_move_id ORDER BY r.date DESC NULLS LAST, r.stock_move_id DESC) = 1

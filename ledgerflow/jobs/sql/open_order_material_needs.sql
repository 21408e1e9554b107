-- Components of undelivered goods against stock and open purchase order lines.
WITH sold AS (
  SELECT product_id, sum(qty_ordered - coalesce(qty_delivered, 0)) AS open_qty FROM {{sale_order_line_details}} l
  WHERE is_physical_good AND sale_order_state IN ('sale', 'done') AND qty_ordered - coalesce(qty_delivered, 0) > 0 GROUP BY product_id
), needs AS (
  SELECT s.product_id, coalesce(b.component_product_id, s.product_id) AS component_product_id,
         open_qty * CASE WHEN b.component_product_id IS NULL THEN 1 ELSE b.qty_per_unit END AS need
  FROM sold s LEFT JOIN {{bom_leaf_components}} b ON b.root_product_id = s.product_id
), needed AS (
  SELECT component_product_id, CASE WHEN count(need) = count(*) THEN sum(need) END AS required_qty, count(DISTINCT product_id) AS sold_products
  FROM needs GROUP BY 1
), stock AS (SELECT product_id, sum(on_hand) AS q FROM {{stock_on_hand}} s GROUP BY 1
), ordered AS (
  SELECT l.product_id, sum(l.product_qty - coalesce(l.qty_received, 0)) AS q
  FROM (SELECT unnest(erp_purchase_order_lines) FROM erp_records WHERE erp_purchase_order_lines IS NOT NULL) l
  JOIN (SELECT unnest(erp_purchase_orders) FROM erp_records WHERE erp_purchase_orders IS NOT NULL) o USING (purchase_order_id)
  WHERE l._dlt_deleted_at IS NULL AND o._dlt_deleted_at IS NULL AND l.company_id IS DISTINCT FROM 8 AND o.company_id IS DISTINCT FROM 8
    AND l.display_type IS NULL AND o.state IN ('sent', 'purchase') AND l.product_qty - coalesce(l.qty_received, 0) > 0 GROUP BY 1
)
SELECT component_product_id, required_qty, sold_products, coalesce(s.q, 0) AS on_hand_qty, coalesce(o.q, 0) AS on_order_qty,
       CASE WHEN required_qty IS NOT NULL THEN greatest(required_qty - coalesce(s.q, 0) - coalesce(o.q, 0), 0) END AS shortage_qty
FROM needed n LEFT JOIN stock s ON s.product_id = n.component_product_id LEFT JOIN ordered o ON o.product_id = n.component_product_id

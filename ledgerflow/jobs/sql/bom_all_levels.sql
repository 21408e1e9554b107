-- Path enumeration with a recursive CTE: every active header starts at level 1; a component
-- expands through every active header of its template; at most 15 levels.
WITH RECURSIVE hdr AS (
  SELECT bom_id, product_tmpl_id FROM erp_boms WHERE _dlt_deleted_at IS NULL AND active
), ln AS (
  SELECT bom_id, product_id, product_qty FROM erp_bom_lines WHERE _dlt_deleted_at IS NULL AND product_qty > 0
), walk(top_template_id, component_product_id, qty, depth) AS (
  SELECT h.product_tmpl_id, l.product_id, l.product_qty, 1 FROM hdr h JOIN ln l USING (bom_id)
  UNION ALL
  SELECT w.top_template_id, l.product_id, w.qty * l.product_qty, w.depth + 1
  FROM walk w
  JOIN erp_products p ON p.product_id = w.component_product_id AND p._dlt_deleted_at IS NULL
  JOIN hdr h ON h.product_tmpl_id = p.product_tmpl_id
  JOIN ln l ON l.bom_id = h.bom_id
  WHERE w.depth < 15
)
SELECT top_template_id, component_product_id, sum(qty) AS qty_total, max(depth)::INT AS depth_max, count(*) AS path_count
FROM walk GROUP BY 1, 2

-- One BOM per template (lowest sequence, then id); steps divide by batch size (0 gives NULL);
-- leaves are components with a product row whose template has no chosen BOM.
WITH RECURSIVE prod AS (
  SELECT product_id, product_tmpl_id, active FROM erp_products WHERE _dlt_deleted_at IS NULL
), chosen AS (
  SELECT bom_id, product_tmpl_id, product_qty AS batch FROM (
    SELECT *, row_number() OVER (PARTITION BY product_tmpl_id ORDER BY sequence, bom_id) AS rn
    FROM erp_boms WHERE _dlt_deleted_at IS NULL AND active) WHERE rn = 1
), step AS (
  SELECT c.product_tmpl_id, l.product_id AS child,
         CASE WHEN c.batch = 0 THEN NULL ELSE l.product_qty / c.batch END AS w
  FROM chosen c JOIN erp_bom_lines l ON l.bom_id = c.bom_id
  WHERE l._dlt_deleted_at IS NULL AND l.product_qty > 0 AND l.product_id IS NOT NULL
), walk(root, node, qty, depth) AS (
  SELECT p.product_id, s.child, s.w, 1 FROM prod p JOIN step s USING (product_tmpl_id) WHERE p.active
  UNION ALL
  SELECT w.root, s.child, w.qty * s.w, w.depth + 1
  FROM walk w JOIN prod p ON p.product_id = w.node JOIN step s ON s.product_tmpl_id = p.product_tmpl_id
  WHERE w.depth < 15
)
SELECT root AS root_product_id, node AS component_product_id,
       CASE WHEN count(*) = count(qty) THEN sum(qty) END AS qty_per_unit, max(depth)::INT AS depth_max
FROM walk
WHERE node IN (SELECT product_id FROM prod WHERE product_tmpl_id NOT IN (SELECT product_tmpl_id FROM chosen))
GROUP BY 1, 2

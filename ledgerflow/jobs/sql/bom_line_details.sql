-- Live lines of live headers with component details from the clean products.
WITH pc AS ({{erp_products_clean}})
SELECT l.bom_line_id, l.bom_id, b.product_tmpl_id AS parent_tmpl_id, b.type AS bom_type, b.active AS is_bom_active,
       l.product_id AS component_product_id, pc.product_code AS component_code, pc.product_name AS component_name,
       pc.is_storable AS component_is_storable, l.product_qty
FROM erp_bom_lines l
JOIN erp_boms b ON b.bom_id = l.bom_id AND b._dlt_deleted_at IS NULL
LEFT JOIN pc ON pc.product_id = l.product_id
WHERE l._dlt_deleted_at IS NULL

-- Live headers; product from the header's variant, else the lowest-id clean variant of the template.
WITH pc AS ({{erp_products_clean}}),
first_variant AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_tmpl_id ORDER BY product_id) rn FROM pc) WHERE rn = 1
)
SELECT b.bom_id, b.product_tmpl_id, b.product_id, b.type AS bom_type, b.active AS is_active, b.sequence,
       b.product_qty AS batch_size,
       CASE WHEN b.product_id IS NOT NULL THEN pv.product_name ELSE ft.product_name END AS product_name,
       CASE WHEN b.product_id IS NOT NULL THEN pv.product_code ELSE ft.product_code END AS product_code,
       b.type = 'phantom' AS is_phantom, b.type = 'subcontract' AS is_subcontract
FROM erp_boms b
LEFT JOIN pc pv ON pv.product_id = b.product_id
LEFT JOIN first_variant ft ON ft.product_tmpl_id = b.product_tmpl_id
WHERE b._dlt_deleted_at IS NULL

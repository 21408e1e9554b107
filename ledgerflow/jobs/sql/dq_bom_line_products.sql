SELECT bom_line_id, bom_id, product_id, 'error' AS severity FROM erp_bom_lines
WHERE _dlt_deleted_at IS NULL AND product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM erp_products WHERE _dlt_deleted_at IS NULL AND product_id IS NOT NULL)

-- Clean product variants: live, retired company 8 removed (NULL company kept), en_GB then en_US name,
-- company-1 average cost from the per-company JSON.
SELECT product_id, product_tmpl_id, default_code AS product_code,
       coalesce(json_extract_string(name_json, '$.en_GB'), json_extract_string(name_json, '$.en_US')) AS product_name,
       detailed_type AS product_type, is_storable, purchase_ok AS is_purchasable, active AS is_active,
       tmpl_active AS is_template_active, company_id, categ_complete_name AS category_full_path,
       uom_factor, uom_po_factor,
       try_cast(json_extract_string(standard_price_json, '$."1"') AS DOUBLE) AS standard_price,
       write_date AS updated_at
FROM erp_products
WHERE _dlt_deleted_at IS NULL AND (company_id IS NULL OR company_id <> 8)

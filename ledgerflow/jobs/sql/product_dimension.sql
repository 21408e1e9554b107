-- Clean variants that are active or referenced by moves, BOM headers or lines, with role and suppliers.
WITH pc AS ({{erp_products_clean}}),
ref AS (
  SELECT product_id FROM erp_stock_moves WHERE product_id IS NOT NULL
  UNION SELECT product_id FROM erp_boms WHERE _dlt_deleted_at IS NULL AND product_id IS NOT NULL
  UNION SELECT product_id FROM erp_bom_lines WHERE _dlt_deleted_at IS NULL AND product_id IS NOT NULL
  UNION SELECT erp_quants.product_id FROM erp_records WHERE erp_quants._dlt_deleted_at IS NULL AND erp_quants.product_id IS NOT NULL
  UNION SELECT erp_purchase_order_lines.product_id FROM erp_records
        WHERE erp_purchase_order_lines._dlt_deleted_at IS NULL AND erp_purchase_order_lines.product_id IS NOT NULL
), people AS (
  SELECT u.erp_users.user_id AS user_id, p.erp_partners.partner_name AS user_name
  FROM erp_records u LEFT JOIN erp_records p ON p.erp_partners.partner_id = u.erp_users.partner_id AND p.erp_partners._dlt_deleted_at IS NULL
  WHERE u.erp_users.user_id IS NOT NULL AND u.erp_users._dlt_deleted_at IS NULL
), owned AS (
  SELECT o.erp_template_owners.product_tmpl_id AS product_tmpl_id, o.erp_template_owners.uom_name AS uom_name,
         r.user_name AS responsible_name, s.user_name AS supply_owner_name
  FROM erp_records o LEFT JOIN people r ON r.user_id = o.erp_template_owners.responsible_user_id
       LEFT JOIN people s ON s.user_id = o.erp_template_owners.scm_user_id WHERE o.erp_template_owners IS NOT NULL
), made AS (
  SELECT product_id FROM erp_boms WHERE _dlt_deleted_at IS NULL AND active AND product_id IS NOT NULL
  UNION SELECT p.product_id FROM erp_boms b JOIN erp_products p ON p.product_tmpl_id = b.product_tmpl_id AND p._dlt_deleted_at IS NULL
        WHERE b._dlt_deleted_at IS NULL AND b.active AND b.product_id IS NULL
), used AS (
  SELECT DISTINCT l.product_id FROM erp_bom_lines l JOIN erp_boms b ON b.bom_id = l.bom_id AND b._dlt_deleted_at IS NULL AND b.active
  WHERE l._dlt_deleted_at IS NULL AND l.product_id IS NOT NULL
), sup AS ({{product_supplier_lists}})
SELECT pc.product_id, pc.product_tmpl_id, pc.product_code, pc.product_name, pc.category_full_path, pc.company_id,
       CASE pc.product_type WHEN 'consu' THEN 'Goods' WHEN 'service' THEN 'Service' ELSE pc.product_type END AS product_type,
       CASE WHEN pc.product_type = 'service' THEN 'Service' WHEN pc.product_type = 'consu' AND pc.is_storable THEN 'Storable Product'
            WHEN pc.product_type = 'consu' THEN 'Consumable' END AS product_type_label,
       CASE WHEN m.product_id IS NOT NULL AND u.product_id IS NOT NULL THEN 'subassembly' WHEN m.product_id IS NOT NULL THEN 'end_product'
            WHEN u.product_id IS NOT NULL THEN 'component' ELSE 'standalone' END AS product_role,
       o.uom_name, pc.uom_factor, pc.uom_po_factor, o.responsible_name, o.supply_owner_name, sup.primary_vendor_id, coalesce(sup.other_vendor_ids, []) AS other_vendor_ids,
       pc.is_active, pc.is_purchasable, pc.is_storable, pc.standard_price, pc.updated_at
FROM pc LEFT JOIN made m USING (product_id) LEFT JOIN used u USING (product_id) LEFT JOIN sup USING (product_id) LEFT JOIN owned o ON o.product_tmpl_id = pc.product_tmpl_id
WHERE pc.is_active OR pc.product_id IN (SELECT product_id FROM ref)

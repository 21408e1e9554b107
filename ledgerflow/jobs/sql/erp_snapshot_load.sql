-- What a second full snapshot does to mirrors filled by a first one.
WITH rows AS (
    SELECT 'erp_stock_moves' AS table_name, stock_move_id AS key, write_date < DATE '2026-07-01' AS in_first, _dlt_deleted_at IS NULL AS in_second FROM erp_stock_moves
    UNION ALL
    SELECT 'erp_products' AS table_name, product_id AS key, write_date < DATE '2026-07-01' AS in_first, _dlt_deleted_at IS NULL AS in_second FROM erp_products
    UNION ALL
    SELECT 'erp_boms' AS table_name, bom_id AS key, write_date < DATE '2026-07-01' AS in_first, _dlt_deleted_at IS NULL AS in_second FROM erp_boms
    UNION ALL
    SELECT 'erp_bom_lines' AS table_name, bom_line_id AS key, write_date < DATE '2026-07-01' AS in_first, _dlt_deleted_at IS NULL AS in_second FROM erp_bom_lines
    UNION ALL
    SELECT 'erp_supplier_prices' AS table_name, supplierinfo_id AS key, write_date < DATE '2026-07-01' AS in_first, true AS in_second FROM erp_supplier_prices
    UNION ALL
    SELECT 'erp_locations' AS table_name, location_id AS key, true AS in_first, true AS in_second FROM erp_locations
    UNION ALL
    SELECT 'erp_sale_orders' AS table_name, sale_order_id AS key, write_date < DATE '2026-07-01' AS in_first, _dlt_deleted_at IS NULL AS in_second FROM erp_sale_orders
    UNION ALL
    SELECT 'erp_partners' AS table_name, erp_partners.partner_id AS key, erp_partners.write_date < DATE '2026-07-01' AS in_first, erp_partners._dlt_deleted_at IS NULL AS in_second FROM erp_records WHERE erp_partners IS NOT NULL
    UNION ALL
    SELECT 'erp_users' AS table_name, erp_users.user_id AS key, erp_users.write_date < DATE '2026-07-01' AS in_first, erp_users._dlt_deleted_at IS NULL AS in_second FROM erp_records WHERE erp_users IS NOT NULL
    UNION ALL
    SELECT 'erp_template_owners' AS table_name, erp_template_owners.product_tmpl_id AS key, true AS in_first, true AS in_second FROM erp_records WHERE erp_template_owners IS NOT NULL
    UNION ALL
    SELECT 'erp_purchase_orders' AS table_name, erp_purchase_orders.purchase_order_id AS key, erp_purchase_orders.write_date < DATE '2026-07-01' AS in_first, erp_purchase_orders._dlt_deleted_at IS NULL AS in_second FROM erp_records WHERE erp_purchase_orders IS NOT NULL
    UNION ALL
    SELECT 'erp_purchase_order_lines' AS table_name, erp_purchase_order_lines.purchase_order_line_id AS key, erp_purchase_order_lines.write_date < DATE '2026-07-01' AS in_first, erp_purchase_order_lines._dlt_deleted_at IS NULL AS in_second FROM erp_records WHERE erp_purchase_order_lines IS NOT NULL
    UNION ALL
    SELECT 'erp_sale_order_lines' AS table_name, erp_sale_order_lines.sale_order_line_id AS key, erp_sale_order_lines.write_date < DATE '2026-07-01' AS in_first, erp_sale_order_lines._dlt_deleted_at IS NULL AS in_second FROM erp_records WHERE erp_sale_order_lines IS NOT NULL
    UNION ALL
    SELECT 'erp_picking_types' AS table_name, erp_picking_types.picking_type_id AS key, true AS in_first, true AS in_second FROM erp_records WHERE erp_picking_types IS NOT NULL
    UNION ALL
    SELECT 'erp_pickings' AS table_name, erp_pickings.picking_id AS key, erp_pickings.write_date < DATE '2026-07-01' AS in_first, erp_pickings._dlt_deleted_at IS NULL AS in_second FROM erp_records WHERE erp_pickings IS NOT NULL
    UNION ALL
    SELECT 'erp_quants' AS table_name, erp_quants.quant_id AS key, erp_quants.write_date < DATE '2026-07-01' AS in_first, erp_quants._dlt_deleted_at IS NULL AS in_second FROM erp_records WHERE erp_quants IS NOT NULL
), keys AS (
    SELECT table_name, key, bool_or(in_first) AS known, bool_or(in_second) AS present, count(*) FILTER (in_second) AS staged
    FROM rows GROUP BY ALL HAVING bool_or(in_first) OR bool_or(in_second)
)
SELECT table_name, sum(staged)::BIGINT AS staged_rows, count(*) FILTER (present AND NOT known) AS inserted,
       count(*) FILTER (present AND known) AS updated, count(*) FILTER (NOT present) AS tombstoned, count(*) AS mirror_rows
FROM keys GROUP BY table_name

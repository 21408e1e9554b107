-- Product lines of each live order, and those that physically ship.
SELECT o.sale_order_id, o.name AS sale_order_name, count(l.product_id) AS product_lines,
       count(*) FILTER (l.is_physical_good) AS physical_goods_lines, count(*) FILTER (l.is_physical_good) > 0 AS has_physical_goods,
       count(l.product_id) > 0 AND count(*) FILTER (l.is_physical_good) = 0 AS is_software_or_service_only
FROM erp_sale_orders o LEFT JOIN {{sale_order_line_details}} l ON l.sale_order_id = o.sale_order_id AND l.product_id IS NOT NULL
WHERE o._dlt_deleted_at IS NULL AND o.company_id IS DISTINCT FROM 8 GROUP BY o.sale_order_id, o.name

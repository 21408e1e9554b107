-- Merged confirmed orders matched to other cancelled orders by trimmed legacy shipment id.
WITH so AS (SELECT * FROM erp_sale_orders WHERE _dlt_deleted_at IS NULL),
parts AS (
  SELECT DISTINCT sale_order_id, trim(p) AS part
  FROM (SELECT sale_order_id, unnest(string_split(legacy_shipment_ids, ',')) AS p FROM so
        WHERE state IN ('sale', 'done') AND contains(legacy_shipment_ids, ','))
)
SELECT parts.sale_order_id, min(src.cleared_date) AS recovered_cleared_date,
       string_agg(DISTINCT src.name, ', ' ORDER BY src.name) AS merged_source_sale_orders
FROM parts JOIN so src ON src.state = 'cancel' AND src.legacy_shipment_ids = parts.part
  AND src.sale_order_id <> parts.sale_order_id
GROUP BY 1

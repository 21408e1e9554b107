-- The current week of the cost snapshot history equals this run's costs.
WITH pc AS ({{erp_products_clean}}),
leaves AS ({{bom_leaf_components}}),
vp AS ({{primary_vendor_prices}}),
rows AS (
  SELECT l.root_product_id, l.component_product_id, l.qty_per_unit, c.standard_price AS avco,
         vp.net_price_base_unit_chf AS vendor, vp.vendor_partner_id, vp.is_price_expired
  FROM leaves l
  JOIN pc c ON c.product_id = l.component_product_id
  LEFT JOIN vp ON vp.product_id = l.component_product_id
  WHERE l.root_product_id IN (SELECT product_id FROM pc)
)
SELECT DATE '2026-12-28' AS snapshot_week, root_product_id, component_product_id, qty_per_unit,
       avco AS avco_unit_cost_chf, vendor AS vendor_unit_cost_chf, qty_per_unit * avco AS avco_cost_chf,
       qty_per_unit * vendor AS vendor_cost_chf, vendor_partner_id,
       nullif(concat_ws(',',
         CASE WHEN vendor IS NULL THEN 'missing_vendor_price' END,
         CASE WHEN vendor = 0 THEN 'zero_vendor_price' END,
         CASE WHEN avco IS NULL THEN 'missing_avco' END,
         CASE WHEN avco = 0 THEN 'zero_avco' END,
         CASE WHEN is_price_expired THEN 'expired_vendor_price' END,
         CASE WHEN (avco <> 0 AND vendor / avco > 20) OR (vendor <> 0 AND avco / vendor > 20) THEN 'extreme_ratio' END), '') AS price_flags
FROM rows

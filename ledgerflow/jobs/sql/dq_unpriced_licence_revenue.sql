-- Counted licence commissions whose price is not in the price list.
SELECT sku_revenue, count(*) AS commissions, sum(sku_revenue) AS revenue FROM {{commissions}} c
WHERE is_counted AND lower(trim(object_type)) = 'licence'
  AND sku_revenue NOT IN (SELECT licence_price_lookup.sku_revenue FROM landed_files WHERE licence_price_lookup IS NOT NULL)
GROUP BY sku_revenue

-- Supplier price with the start date closest to 2026-07-06 per template.
SELECT product_tmpl_id, supplierinfo_id, partner_id, date_start, days_from_as_of, price FROM (
  SELECT *, CAST(date_start - DATE '2026-07-06' AS INT) AS days_from_as_of,
         row_number() OVER (PARTITION BY product_tmpl_id
                            ORDER BY abs(date_start - DATE '2026-07-06'), date_start, supplierinfo_id) AS rn
  FROM erp_supplier_prices WHERE date_start IS NOT NULL)
WHERE rn = 1

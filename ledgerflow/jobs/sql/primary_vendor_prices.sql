-- Best supplier row per active variant and its net CHF unit price at the latest complete fixing on or before 2026-12-31.
WITH v AS (
  SELECT product_id, product_tmpl_id, uom_factor, uom_po_factor FROM erp_products
  WHERE _dlt_deleted_at IS NULL AND active AND tmpl_active
), rows AS (
  SELECT s.*, v.product_id AS pid, v.uom_factor, v.uom_po_factor FROM erp_supplier_prices s
  JOIN v ON (s.product_id IS NOT NULL AND v.product_id = s.product_id)
         OR (s.product_id IS NULL AND v.product_tmpl_id = s.product_tmpl_id)
), ranked AS (
  SELECT *, coalesce(date_end < DATE '2026-12-31', false) AS expired,
         row_number() OVER (PARTITION BY pid ORDER BY
           CASE WHEN regexp_full_match(trim(vendor_priority), '[+-]?[0-9]+') THEN CAST(trim(vendor_priority) AS INT) ELSE 999 END,
           sequence, coalesce(date_end < DATE '2026-12-31', false), min_qty, supplierinfo_id) AS rn
  FROM rows
), fx AS (
  SELECT chf_to_usd AS usd, chf_to_usd / eur_to_usd AS eur FROM fx_fixings
  WHERE rate_date <= DATE '2026-12-31' AND chf_to_usd IS NOT NULL AND eur_to_usd IS NOT NULL
  ORDER BY rate_date DESC LIMIT 1
)
SELECT pid AS product_id, supplierinfo_id, partner_id AS vendor_partner_id, currency_code,
       price * (1 - discount / 100) AS net_price_purchase_uom,
       price * (1 - discount / 100) * coalesce(uom_po_factor, 1) / coalesce(uom_factor, 1)
         / coalesce(CASE currency_code WHEN 'CHF' THEN 1.0 WHEN 'USD' THEN fx.usd WHEN 'EUR' THEN fx.eur END, 1) AS net_price_base_unit_chf,
       expired AS is_price_expired
FROM ranked LEFT JOIN fx ON true WHERE rn = 1

-- Four weekly snapshots (weeks ending 2026-12-31 back by 7 days) of the cost totals and their week-over-week change.
WITH leaves AS ({{bom_leaf_components}}),
pc AS ({{erp_products_clean}}),
weeks AS (SELECT CAST(DATE '2026-12-31' - INTERVAL (7 * k) DAY AS DATE) AS as_of FROM range(4) t(k)),
v AS (
  SELECT product_id, product_tmpl_id, uom_factor, uom_po_factor FROM erp_products
  WHERE _dlt_deleted_at IS NULL AND active AND tmpl_active
), rows AS (
  SELECT w.as_of, s.*, v.product_id AS pid, v.uom_factor, v.uom_po_factor FROM weeks w, erp_supplier_prices s
  JOIN v ON (s.product_id IS NOT NULL AND v.product_id = s.product_id)
         OR (s.product_id IS NULL AND v.product_tmpl_id = s.product_tmpl_id)
), ranked AS (
  SELECT *, coalesce(date_end < as_of, false) AS expired,
         row_number() OVER (PARTITION BY as_of, pid ORDER BY
           CASE WHEN regexp_full_match(trim(vendor_priority), '[+-]?[0-9]+') THEN CAST(trim(vendor_priority) AS INT) ELSE 999 END,
           sequence, coalesce(date_end < as_of, false), min_qty, supplierinfo_id) AS rn
  FROM rows
), fx AS (
  SELECT w.as_of, arg_max(f.chf_to_usd, f.rate_date) AS usd, arg_max(f.chf_to_usd / f.eur_to_usd, f.rate_date) AS eur
  FROM weeks w JOIN fx_fixings f ON f.rate_date <= w.as_of AND f.chf_to_usd IS NOT NULL AND f.eur_to_usd IS NOT NULL
  GROUP BY 1
), vp AS (
  SELECT r.as_of, pid AS product_id, expired AS is_price_expired, partner_id AS vendor_partner_id,
         price * (1 - discount / 100) * coalesce(uom_po_factor, 1) / coalesce(uom_factor, 1)
           / coalesce(CASE currency_code WHEN 'CHF' THEN 1.0 WHEN 'USD' THEN fx.usd WHEN 'EUR' THEN fx.eur END, 1) AS vendor
  FROM ranked r LEFT JOIN fx USING (as_of) WHERE rn = 1
), costs AS (
  SELECT CAST(date_trunc('week', w.as_of) AS DATE) AS snapshot_week, l.root_product_id, l.qty_per_unit * c.standard_price AS avco_cost,
         l.qty_per_unit * vp.vendor AS vendor_cost
  FROM weeks w CROSS JOIN leaves l
  JOIN pc c ON c.product_id = l.component_product_id
  LEFT JOIN vp ON vp.product_id = l.component_product_id AND vp.as_of = w.as_of
  WHERE l.root_product_id IN (SELECT product_id FROM pc)
), totals AS (
  SELECT snapshot_week, root_product_id, sum(avco_cost) AS avco_total, sum(vendor_cost) AS vendor_total FROM costs GROUP BY 1, 2
)
SELECT snapshot_week, root_product_id, avco_total, vendor_total,
       avco_total - lag(avco_total) OVER w AS avco_change, vendor_total - lag(vendor_total) OVER w AS vendor_change,
       lag(snapshot_week) OVER w AS previous_week
FROM totals WINDOW w AS (PARTITION BY root_product_id ORDER BY snapshot_week)

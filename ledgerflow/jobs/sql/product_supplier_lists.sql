-- Per live variant: supplier rows ranked by sequence and id; first is primary, the rest ordered.
WITH v AS (SELECT product_id, product_tmpl_id FROM erp_products WHERE _dlt_deleted_at IS NULL),
rows AS (
  SELECT v.product_id, s.partner_id, s.sequence, s.supplierinfo_id FROM v JOIN erp_supplier_prices s
    ON (s.product_id IS NOT NULL AND s.product_id = v.product_id)
    OR (s.product_id IS NULL AND s.product_tmpl_id = v.product_tmpl_id)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY sequence, supplierinfo_id) AS rn FROM rows
)
SELECT v.product_id,
       max(r.partner_id) FILTER (WHERE r.rn = 1) AS primary_vendor_id,
       coalesce(list(r.partner_id ORDER BY r.rn) FILTER (WHERE r.rn > 1), []) AS other_vendor_ids,
       count(r.rn) AS supplier_rows
FROM v LEFT JOIN ranked r USING (product_id)
GROUP BY v.product_id

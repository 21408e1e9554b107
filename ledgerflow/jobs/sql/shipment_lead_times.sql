-- Confirmed external main-entity orders with a pickup date; clearance recovered from merged sources.
WITH so AS (SELECT * FROM erp_sale_orders WHERE _dlt_deleted_at IS NULL),
rec AS ({{merged_order_sources}}),
r AS (
  SELECT so.sale_order_id, coalesce(so.cleared_date, rec.recovered_cleared_date) AS cd, so.cleared_date AS own,
         rec.recovered_cleared_date AS recd, so.pickup_date, coalesce(contains(so.legacy_shipment_ids, ','), false) AS merged
  FROM so LEFT JOIN rec USING (sale_order_id)
  WHERE so.state IN ('sale', 'done') AND so.company_id = 1 AND NOT coalesce(so.partner_id IN (1, 2, 3), false)
    AND so.pickup_date IS NOT NULL
)
SELECT sale_order_id, cd AS cleared_date, pickup_date, date_trunc('week', pickup_date)::DATE AS pickup_week,
       date_trunc('month', pickup_date)::DATE AS pickup_month, (pickup_date - cd)::INT AS lead_time_days,
       coalesce(pickup_date - cd >= 0, false) AS has_valid_lead_time,
       coalesce(pickup_date - cd < 0, false) AS is_negative_lead_time,
       coalesce(pickup_date - cd BETWEEN 0 AND 7, false) AS is_within_7_days,
       coalesce(pickup_date - cd BETWEEN 0 AND 14, false) AS is_within_14_days,
       own IS NULL AND recd IS NOT NULL AS is_cleared_date_recovered,
       CASE WHEN cd IS NOT NULL THEN NULL WHEN merged THEN 'merged order — sources not recoverable' ELSE 'unexplained' END
         AS missing_clearance_reason
FROM r

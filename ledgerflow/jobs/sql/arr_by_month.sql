-- Licence and cloud months together, per month and type, sums rounded to cents.
WITH u AS (
  SELECT licence_id AS item, month_date, licence_type_label, monthly_rr_sheet_usd AS s, monthly_rr_prorated_usd AS p
  FROM {{licence_months}} a
  UNION ALL
  SELECT line_item_id, month_date, licence_type_label, monthly_rr_sheet_usd, monthly_rr_prorated_usd
  FROM {{cloud_months}} b
), g AS (
  SELECT month_date, licence_type_label, round(sum(s), 2) AS ms, round(sum(p), 2) AS mp, count(DISTINCT item) AS items
  FROM u GROUP BY 1, 2
)
SELECT month_date, licence_type_label, ms AS monthly_rr_sheet_usd, mp AS monthly_rr_prorated_usd, items,
       12 * ms AS arr_sheet_usd, mp - ms AS method_delta_usd
FROM g

-- Both methods per positive cloud line and month; missing or unknown rates count 1.0.
WITH s AS (SELECT * FROM {{cloud_subscriptions}} x WHERE amount > 0 AND end_date > start_date),
r AS (SELECT s.*, fx.eur_to_usd AS eur, fx.chf_to_usd AS chf FROM s ASOF LEFT JOIN fx_fixings fx ON s.start_date >= fx.rate_date),
c AS (
  SELECT *, amount * coalesce(CASE currency WHEN 'USD' THEN 1.0 WHEN 'EUR' THEN eur WHEN 'CHF' THEN chf END, 1.0) AS usd,
         end_date - start_date AS td,
         12 * (year(end_date) - year(start_date)) + month(end_date) - month(start_date)
           - CASE WHEN day(end_date) < day(start_date) THEN 1 ELSE 0 END + 1 AS tm
  FROM r
), mo AS (
  SELECT c.*, CAST(m AS DATE) AS month_date
  FROM c, generate_series(greatest(date_trunc('month', start_date), DATE '2020-01-01'),
                          least(date_trunc('month', end_date), DATE '2030-12-01'), INTERVAL 1 MONTH) g(m)
)
SELECT line_item_id, deal_id, month_date, 'Cloud' AS licence_type_label, usd / tm AS monthly_rr_sheet_usd,
       CASE WHEN least(end_date, month_date + INTERVAL 1 MONTH)::DATE - greatest(start_date, month_date) > 0
            THEN usd * (least(end_date, month_date + INTERVAL 1 MONTH)::DATE - greatest(start_date, month_date)) / td END
         AS monthly_rr_prorated_usd
FROM mo

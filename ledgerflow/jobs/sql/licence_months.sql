-- Both recognition methods per licence and month, months clipped to 2020-01 .. 2030-12.
WITH l AS (
  SELECT *, coalesce(end_date, blu_end_date) AS e FROM {{licences_clean}} x
  WHERE in_scope AND NOT is_excluded AND amount_source IS NOT NULL AND start_date IS NOT NULL
    AND coalesce(end_date, blu_end_date) > start_date
), r AS (
  SELECT l.*, fx.eur_to_usd AS eur, fx.chf_to_usd AS chf FROM l ASOF LEFT JOIN fx_fixings fx ON l.start_date >= fx.rate_date
), c AS (
  SELECT *, (e - start_date) AS td,
         12 * (year(e) - year(start_date)) + month(e) - month(start_date) - CASE WHEN day(e) < day(start_date) THEN 1 ELSE 0 END + 1 AS tm,
         coalesce(currency IN ('USD', 'EUR', 'CHF'), false) AS known,
         coalesce(CASE currency WHEN 'USD' THEN 1.0 WHEN 'EUR' THEN eur WHEN 'CHF' THEN chf END, 1.0) AS rate
  FROM r
), mo AS (
  SELECT c.*, CAST(m AS DATE) AS month_date
  FROM c, generate_series(greatest(date_trunc('month', start_date), DATE '2020-01-01'),
                          least(date_trunc('month', e), DATE '2030-12-01'), INTERVAL 1 MONTH) g(m)
)
SELECT licence_id, month_date, licence_type_label,
       CASE WHEN known THEN amount_source * rate / tm
            ELSE amount_source / nullif(round(td / 30.44), 0) END AS monthly_rr_sheet_usd,
       CASE WHEN least(e, month_date + INTERVAL 1 MONTH)::DATE - greatest(start_date, month_date) > 0
            THEN (CASE WHEN known THEN amount_source * rate ELSE amount_source END)
                 * (least(e, month_date + INTERVAL 1 MONTH)::DATE - greatest(start_date, month_date)) / td END AS monthly_rr_prorated_usd
FROM mo

-- Live licences with strict y-m-d dates, plain-number amounts and the start-date fixing.
WITH m AS (SELECT * FROM {{crm_object_mirror}} x WHERE deleted_at IS NULL AND object_type = 'licenses'),
p AS (
  SELECT object_id AS licence_id, json_extract_string(properties_json, '$.type') AS licence_type_label,
         json_extract_string(properties_json, '$.warranty_service_start_date') AS s,
         json_extract_string(properties_json, '$.expiration_date') AS e,
         json_extract_string(properties_json, '$.blu_end_date') AS b,
         nullif(json_extract_string(properties_json, '$.associated_deal_currency'), '') AS currency,
         json_extract_string(properties_json, '$.recurring_revenue_amount_net__usd_') AS amt,
         json_extract_string(properties_json, '$.exclude_license_from_the_main_arr_workflow') IS NOT NULL AS is_excluded
  FROM m
), d AS (
  SELECT *,
    CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(printf('%s-%02d-%02d', split_part(s, '-', 1), split_part(s, '-', 2)::INT, split_part(s, '-', 3)::INT) AS DATE) END AS start_date,
    CASE WHEN regexp_full_match(e, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(printf('%s-%02d-%02d', split_part(e, '-', 1), split_part(e, '-', 2)::INT, split_part(e, '-', 3)::INT) AS DATE) END AS end_date,
    CASE WHEN regexp_full_match(b, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(printf('%s-%02d-%02d', split_part(b, '-', 1), split_part(b, '-', 2)::INT, split_part(b, '-', 3)::INT) AS DATE) END AS blu_end_date,
    CASE WHEN regexp_full_match(amt, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN try_cast(amt AS DOUBLE) END AS amount_source
  FROM p
), r AS (
  SELECT d.*, fx.eur_to_usd, fx.chf_to_usd FROM d ASOF LEFT JOIN fx_fixings fx ON d.start_date >= fx.rate_date
)
SELECT licence_id, licence_type_label, start_date, end_date, blu_end_date, currency, amount_source,
       amount_source * CASE currency WHEN 'USD' THEN 1.0 WHEN 'EUR' THEN eur_to_usd WHEN 'CHF' THEN chf_to_usd END AS amount_usd,
       is_excluded, (end_date - start_date)::INT AS term_days,
       (12 * (year(end_date) - year(start_date)) + month(end_date) - month(start_date)
         - CASE WHEN day(end_date) < day(start_date) THEN 1 ELSE 0 END + 1)::INT AS term_months,
       coalesce(licence_type_label IN ('Subscription', 'Maintenance', 'Support Plan', 'Term Licence', 'Floating', 'Legacy Bundle'), false) AS in_scope,
       coalesce(start_date <= DATE '2026-12-31' AND DATE '2026-12-31' <= coalesce(end_date, blu_end_date), false) AS is_recognising_today,
       CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'missing dates'
            WHEN day(start_date) = day(end_date) THEN 'anniversary day'
            WHEN day(end_date + 1) = day(start_date) THEN 'day before' ELSE 'other' END AS expiry_convention
FROM r

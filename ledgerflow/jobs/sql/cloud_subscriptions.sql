-- Cloud SKU line items linked to won deals with a strict y-m-d start date.
WITH m AS (SELECT * FROM {{crm_object_mirror}} x WHERE deleted_at IS NULL),
deals AS (
  SELECT object_id AS deal_id, json_extract_string(properties_json, '$.dealstage') AS stage,
         json_extract_string(properties_json, '$.cloud_license_start_date') AS s,
         nullif(trim(json_extract_string(properties_json, '$.deal_currency_code'), E' \t\n\r\x0b\x0c'), '') AS dc,
         json_extract_string(properties_json, '$.deal_currency_code') AS dc_raw
  FROM m WHERE object_type = 'deals'
), items AS (
  SELECT object_id AS line_item_id, json_extract_string(properties_json, '$.hs_sku') AS sku,
         json_extract_string(properties_json, '$.hs_line_item_currency_code') AS ic_raw,
         json_extract_string(properties_json, '$.amount') AS amt
  FROM m WHERE object_type = 'line_items'
), links AS (
  SELECT DISTINCT from_object_id AS deal_id, to_object_id AS line_item_id FROM {{crm_edge_mirror}} e
  WHERE from_object_type = 'deals' AND to_object_type = 'line_items'
), j AS (
  SELECT i.line_item_id, d.deal_id, i.sku,
         CASE upper(i.sku) WHEN 'CLD-1Y' THEN 1 WHEN 'CLD-3Y' THEN 3 WHEN 'CLD-5Y' THEN 5 END AS term_years,
         CASE WHEN regexp_full_match(d.s, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(printf('%s-%02d-%02d', split_part(d.s, '-', 1), split_part(d.s, '-', 2)::INT, split_part(d.s, '-', 3)::INT) AS DATE) END AS start_date,
         coalesce(CASE WHEN trim(i.ic_raw) <> '' THEN i.ic_raw END, CASE WHEN trim(d.dc_raw) <> '' THEN d.dc_raw END) AS currency,
         CASE WHEN regexp_full_match(i.amt, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN try_cast(i.amt AS DOUBLE) END AS amount,
         d.stage
  FROM links k JOIN items i USING (line_item_id) JOIN deals d USING (deal_id)
)
SELECT line_item_id, deal_id, sku, term_years::INT AS term_years, start_date,
       CAST(start_date + to_years(term_years) - INTERVAL 1 DAY AS DATE) AS end_date, currency, amount, amount = 0 AS is_zero_amount
FROM j WHERE term_years IS NOT NULL AND stage = 'closedwon' AND start_date IS NOT NULL

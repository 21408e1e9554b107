-- Live 2026 commissions with typed revenue and flags.
WITH m AS (SELECT * FROM {{crm_object_mirror}} x WHERE deleted_at IS NULL AND object_type = 'commissions'),
p AS (
  SELECT object_id AS commission_id, json_extract_string(properties_json, '$.year') AS year,
         json_extract_string(properties_json, '$.quarter') AS quarter,
         json_extract_string(properties_json, '$.object_type') AS object_type,
         json_extract_string(properties_json, '$.status') AS status,
         json_extract_string(properties_json, '$.sku_revenue') AS rev,
         json_extract_string(properties_json, '$.split_deal') AS split
  FROM m
)
SELECT commission_id, year, quarter, object_type, status,
       CASE WHEN regexp_full_match(rev, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN try_cast(rev AS DOUBLE) END AS sku_revenue,
       coalesce(split = 'true', false) AS is_split_deal,
       coalesce(status = 'Confirmed' AND CASE WHEN regexp_full_match(rev, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN try_cast(rev AS DOUBLE) END > 0, false) AS is_counted
FROM p WHERE year = '2026'

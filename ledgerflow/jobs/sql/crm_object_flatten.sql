-- Typed CRM rows: digits are epoch ms, ISO text with a zone converts to UTC, zoneless is UTC.
WITH t AS (
  SELECT *, json_extract_string(properties_json, '$.createdate') AS p_created,
         json_extract_string(properties_json, '$.hs_lastmodifieddate') AS p_mod1,
         json_extract_string(properties_json, '$.lastmodifieddate') AS p_mod2
  FROM crm_object_log
), p AS (
  SELECT *,
    coalesce(
      CASE WHEN regexp_full_match(trim(created_at), '[0-9]+') THEN make_timestamp(CAST(trim(created_at) AS BIGINT) * 1000)
           ELSE timezone('UTC', try_cast(nullif(trim(created_at), '') || CASE WHEN regexp_matches(trim(created_at), '[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN '' ELSE '+00' END AS TIMESTAMPTZ)) END,
      CASE WHEN regexp_full_match(trim(p_created), '[0-9]+') THEN make_timestamp(CAST(trim(p_created) AS BIGINT) * 1000)
           ELSE timezone('UTC', try_cast(nullif(trim(p_created), '') || CASE WHEN regexp_matches(trim(p_created), '[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN '' ELSE '+00' END AS TIMESTAMPTZ)) END) AS c_ts,
    coalesce(
      CASE WHEN regexp_full_match(trim(updated_at), '[0-9]+') THEN make_timestamp(CAST(trim(updated_at) AS BIGINT) * 1000)
           ELSE timezone('UTC', try_cast(nullif(trim(updated_at), '') || CASE WHEN regexp_matches(trim(updated_at), '[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN '' ELSE '+00' END AS TIMESTAMPTZ)) END,
      CASE WHEN regexp_full_match(trim(p_mod1), '[0-9]+') THEN make_timestamp(CAST(trim(p_mod1) AS BIGINT) * 1000)
           ELSE timezone('UTC', try_cast(nullif(trim(p_mod1), '') || CASE WHEN regexp_matches(trim(p_mod1), '[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN '' ELSE '+00' END AS TIMESTAMPTZ)) END,
      CASE WHEN regexp_full_match(trim(p_mod2), '[0-9]+') THEN make_timestamp(CAST(trim(p_mod2) AS BIGINT) * 1000)
           ELSE timezone('UTC', try_cast(nullif(trim(p_mod2), '') || CASE WHEN regexp_matches(trim(p_mod2), '[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN '' ELSE '+00' END AS TIMESTAMPTZ)) END) AS u_ts,
    CASE WHEN regexp_full_match(trim(archived_at), '[0-9]+') THEN make_timestamp(CAST(trim(archived_at) AS BIGINT) * 1000)
         ELSE timezone('UTC', try_cast(nullif(trim(archived_at), '') || CASE WHEN regexp_matches(trim(archived_at), '[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN '' ELSE '+00' END AS TIMESTAMPTZ)) END AS a_ts
  FROM t
)
SELECT object_type, object_id, run_id, attempt, extracted_at, c_ts AS created_at, u_ts AS updated_at, archived,
       CASE WHEN archived THEN coalesce(a_ts, TIMESTAMP '2027-01-01 00:00:00') END AS archived_at,
       CASE WHEN archived THEN 'archived' END AS deletion_source, properties_json
FROM p

-- Live contacts from the mirror with properties lifted; blanks as NULL, email lower-cased and trimmed.
WITH m AS (SELECT * FROM {{crm_object_mirror}} x WHERE deleted_at IS NULL AND object_type = 'contacts')
SELECT object_id AS contact_id,
       CASE WHEN trim(json_extract_string(properties_json, '$.firstname'), E' \t\n\r\x0b\x0c') <> '' THEN json_extract_string(properties_json, '$.firstname') END AS first_name,
       CASE WHEN trim(json_extract_string(properties_json, '$.lastname'), E' \t\n\r\x0b\x0c') <> '' THEN json_extract_string(properties_json, '$.lastname') END AS last_name,
       nullif(lower(trim(json_extract_string(properties_json, '$.email'), E' \t\n\r\x0b\x0c')), '') AS email,
       CASE WHEN trim(json_extract_string(properties_json, '$.lifecyclestage'), E' \t\n\r\x0b\x0c') <> '' THEN json_extract_string(properties_json, '$.lifecyclestage') END AS lifecycle_stage,
       CASE WHEN trim(json_extract_string(properties_json, '$.hs_lead_status'), E' \t\n\r\x0b\x0c') <> '' THEN json_extract_string(properties_json, '$.hs_lead_status') END AS lead_status,
       CASE WHEN regexp_full_match(trim(json_extract_string(properties_json, '$.notes_last_contacted')), '[0-9]+')
            THEN make_timestamp(CAST(trim(json_extract_string(properties_json, '$.notes_last_contacted')) AS BIGINT) * 1000)
            ELSE timezone('UTC', try_cast(nullif(trim(json_extract_string(properties_json, '$.notes_last_contacted')), '') || CASE WHEN regexp_matches(trim(json_extract_string(properties_json, '$.notes_last_contacted')), '[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN '' ELSE '+00' END AS TIMESTAMPTZ)) END AS last_contacted_at,
       created_at, updated_at
FROM m

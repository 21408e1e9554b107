-- One row per object: newest version by (updated NULLs last, extracted, attempt); sightings span all rows.
WITH f AS ({{crm_object_flatten}}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY object_type, object_id
                               ORDER BY updated_at DESC NULLS LAST, extracted_at DESC, attempt DESC, run_id DESC) AS rn,
         min(extracted_at) OVER (PARTITION BY object_type, object_id) AS first_seen_at,
         max(extracted_at) OVER (PARTITION BY object_type, object_id) AS last_seen_at
  FROM f
)
SELECT object_type, object_id, created_at, updated_at, archived, archived_at, deletion_source, properties_json,
       first_seen_at, last_seen_at, run_id AS last_run_id, archived_at AS deleted_at
FROM ranked WHERE rn = 1

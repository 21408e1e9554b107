-- Watermarks from rows extracted before 2026-07-01; all rows whose updated time falls in their type's window.
WITH f AS ({{crm_object_flatten}}),
wm AS (
  SELECT object_type, greatest(max(updated_at) - INTERVAL 14 DAY, TIMESTAMP '2025-01-01') AS ws
  FROM f WHERE extracted_at < TIMESTAMP '2026-07-01' GROUP BY 1
)
SELECT f.object_type, f.object_id, f.run_id, f.updated_at
FROM f LEFT JOIN wm USING (object_type)
WHERE f.updated_at >= coalesce(wm.ws, TIMESTAMP '2025-01-01') AND f.updated_at <= TIMESTAMP '2026-07-01'

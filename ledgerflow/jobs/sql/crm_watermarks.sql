-- Per type: greatest parsed updated time and a 14-day lookback window floored at 2025-01-01.
SELECT object_type, max(updated_at) AS watermark_at,
       coalesce(greatest(max(updated_at) - INTERVAL 14 DAY, TIMESTAMP '2025-01-01'), TIMESTAMP '2025-01-01') AS window_start,
       TIMESTAMP '2027-01-01' AS window_end
FROM {{crm_object_flatten}} f
GROUP BY 1

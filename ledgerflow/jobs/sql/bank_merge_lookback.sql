-- Target = current legs with ts before 2026-06-01; source rows at or after max(target ts) - 31 days replace or insert.
WITH l AS (SELECT transaction_leg_key, state, coalesce(updated_at, created_at) AS ts FROM {{bank_leg_current}} c),
t AS (SELECT * FROM l WHERE ts < TIMESTAMP '2026-06-01'),
cut AS (SELECT coalesce(max(ts) - INTERVAL 31 DAY, TIMESTAMP '2025-01-01') AS c FROM t),
s AS (SELECT l.* FROM l, cut WHERE l.ts >= cut.c)
SELECT transaction_leg_key, state, ts, true AS from_source FROM s
UNION ALL
SELECT transaction_leg_key, state, ts, false FROM t WHERE transaction_leg_key NOT IN (SELECT transaction_leg_key FROM s)

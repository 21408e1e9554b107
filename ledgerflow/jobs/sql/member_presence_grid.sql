-- Member x export-date grid from first sighting; names forward-filled.
WITH s AS ({{member_snapshots}}),
d AS (SELECT DISTINCT snapshot_date FROM s),
f AS (SELECT user_email, min(snapshot_date) AS first FROM s GROUP BY 1),
g AS (SELECT f.user_email, d.snapshot_date FROM f JOIN d ON d.snapshot_date >= f.first),
j AS (
  SELECT g.user_email, g.snapshot_date, s.user_email IS NOT NULL AS is_present, s.member_role,
         CASE WHEN s.user_email IS NOT NULL THEN lower(s.member_status) ELSE 'removed' END AS member_status,
         s.seat_tier, s.member_name
  FROM g LEFT JOIN s USING (user_email, snapshot_date)
)
SELECT user_email, snapshot_date, is_present, member_role, member_status, seat_tier,
       last_value(member_name IGNORE NULLS) OVER (PARTITION BY user_email ORDER BY snapshot_date
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS member_name
FROM j

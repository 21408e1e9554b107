-- Versions of (role, status, tier, presence) per member: islands of a running count of changes.
WITH g AS ({{member_presence_grid}}),
c AS (
  SELECT *, CASE WHEN lag(snapshot_date) OVER w IS NULL THEN 1
                 WHEN member_role IS NOT DISTINCT FROM lag(member_role) OVER w
                  AND member_status IS NOT DISTINCT FROM lag(member_status) OVER w
                  AND seat_tier IS NOT DISTINCT FROM lag(seat_tier) OVER w
                  AND is_present IS NOT DISTINCT FROM lag(is_present) OVER w THEN 0 ELSE 1 END AS chg
  FROM g WINDOW w AS (PARTITION BY user_email ORDER BY snapshot_date)
), v AS (
  SELECT *, CAST(sum(chg) OVER (PARTITION BY user_email ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING) AS INT) AS version_number
  FROM c
), f AS (
  SELECT user_email, version_number, snapshot_date AS valid_from, is_present, member_role, member_status, seat_tier,
         CAST(lead(snapshot_date) OVER w - 1 AS DATE) AS valid_to,
         lag(member_role) OVER w AS previous_member_role, lag(member_status) OVER w AS previous_member_status,
         lag(seat_tier) OVER w AS previous_seat_tier
  FROM v WHERE chg = 1 WINDOW w AS (PARTITION BY user_email ORDER BY snapshot_date)
)
SELECT sha256(user_email || '|' || CAST(valid_from AS VARCHAR)) AS version_id, user_email, version_number, valid_from, valid_to,
       is_present, member_role, member_status, seat_tier, previous_member_role, previous_member_status, previous_seat_tier,
       CASE WHEN NOT is_present THEN 'removed' WHEN version_number = 1 THEN 'added'
            WHEN coalesce(seat_tier, '') <> coalesce(previous_seat_tier, '') THEN 'seat_tier_changed'
            WHEN coalesce(member_status, '') <> coalesce(previous_member_status, '') THEN 'status_changed'
            WHEN coalesce(member_role, '') <> coalesce(previous_member_role, '') THEN 'role_changed' ELSE 'unchanged' END AS seat_change_type,
       CASE WHEN member_status = 'active' THEN CASE seat_tier WHEN 'premium' THEN 125.0 WHEN 'standard' THEN 25.0 ELSE 0.0 END ELSE 0.0 END AS monthly_cost
FROM f

-- Roster rows by lower(trim(email)) and date; greatest (role, status, tier, name) NULLs first wins.
WITH r AS (
  SELECT *, nullif(lower(trim(user_email, E' \t\n\r\x0b\x0c')), '') AS e FROM seat_exports
), w AS (
  SELECT *, row_number() OVER (PARTITION BY e, export_date ORDER BY member_role DESC NULLS LAST, member_status DESC NULLS LAST,
                               seat_tier DESC NULLS LAST, member_name DESC NULLS LAST) AS rn
  FROM r WHERE e IS NOT NULL
)
SELECT e AS user_email, export_date AS snapshot_date, nullif(member_name, '') AS member_name,
       array_to_string(list_transform(string_split(replace(split_part(e, '@', 1), '.', ' '), ' '),
                                      lambda x: upper(left(x, 1)) || lower(substr(x, 2))), ' ') AS member_display_name,
       member_role, member_status, lower(seat_tier) AS seat_tier, lower(member_status) = 'active' AS is_active_member
FROM w WHERE rn = 1

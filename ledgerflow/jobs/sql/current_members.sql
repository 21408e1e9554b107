-- Snapshot rows at the greatest snapshot date.
SELECT * FROM {{member_snapshots}} s WHERE snapshot_date = (SELECT max(export_date) FROM seat_exports
  WHERE nullif(lower(trim(user_email, E' \t\n\r\x0b\x0c')), '') IS NOT NULL)

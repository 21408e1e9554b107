-- Groups of export date and lower(trim(email)) with more than one row.
SELECT export_date, lower(trim(user_email)) AS user_email, count(*) AS rows FROM seat_exports GROUP BY ALL HAVING count(*) > 1

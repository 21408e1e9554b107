-- Rows, distinct expenses and first sightings of each run.
WITH firsts AS (SELECT id, first(run_id ORDER BY extracted_at, run_id) AS run_id FROM bank_expense_pages GROUP BY id)
SELECT run_id, count(*) AS expense_rows, count(DISTINCT id) AS expenses, (SELECT count(*) FROM firsts f WHERE f.run_id = p.run_id) AS new_expenses,
       TIMESTAMP '2025-01-01 00:00:00' AS window_start, max(extracted_at) AS window_end
FROM bank_expense_pages p GROUP BY run_id

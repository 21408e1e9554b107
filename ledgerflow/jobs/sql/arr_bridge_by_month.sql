-- Month-to-month changes of each customer's annual run rate, over a full grid of customers and months.
WITH edges AS (SELECT DISTINCT from_object_id, to_object_type, to_object_id FROM {{crm_edge_mirror}} e WHERE from_object_type = 'deals'),
owners AS (
  SELECT i.to_object_type AS t, i.to_object_id AS id, min(c.to_object_id) AS company FROM edges i
  JOIN edges c ON c.from_object_id = i.from_object_id AND c.to_object_type = 'companies' GROUP BY ALL
), items AS (
  SELECT 'licenses' AS t, licence_id AS id, month_date, monthly_rr_sheet_usd AS usd FROM {{licence_months}} a
  UNION ALL SELECT 'line_items', line_item_id, month_date, monthly_rr_sheet_usd FROM {{cloud_months}} b
), arr AS (
  SELECT coalesce('company ' || o.company, i.t || i.id) AS customer, month_date, 12 * sum(coalesce(usd, 0)) AS arr
  FROM items i LEFT JOIN owners o ON o.t = i.t AND o.id = i.id GROUP BY ALL
), months AS (SELECT unnest(generate_series(min(month_date), max(month_date), INTERVAL 1 MONTH))::DATE AS month_date FROM arr
), grid AS (
  SELECT m.month_date, c.customer, a.arr, lag(a.arr) OVER w AS was, count(a.arr) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 AS known
  FROM months m CROSS JOIN (SELECT DISTINCT customer FROM arr) c LEFT JOIN arr a ON a.customer = c.customer AND a.month_date = m.month_date
  WINDOW w AS (PARTITION BY c.customer ORDER BY m.month_date)
), moved AS (SELECT *, coalesce(arr, 0) - coalesce(was, 0) AS d FROM grid)
SELECT month_date, coalesce(sum(was), 0) AS opening_arr,
       coalesce(sum(d) FILTER (abs(d) >= 0.01 AND arr IS NOT NULL AND NOT known), 0) AS new_arr,
       coalesce(sum(d) FILTER (abs(d) >= 0.01 AND arr IS NOT NULL AND known AND was IS NULL), 0) AS returned_arr,
       coalesce(sum(d) FILTER (d >= 0.01 AND arr IS NOT NULL AND was IS NOT NULL), 0) AS expansion_arr,
       coalesce(sum(d) FILTER (d <= -0.01 AND arr IS NOT NULL AND was IS NOT NULL), 0) AS contraction_arr,
       coalesce(sum(d) FILTER (abs(d) >= 0.01 AND arr IS NULL AND was IS NOT NULL), 0) AS churned_arr,
       coalesce(sum(arr), 0) AS closing_arr, count(arr) AS customers
FROM moved GROUP BY month_date

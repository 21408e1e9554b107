WITH n AS (
  SELECT 'crm_object_log' AS source, max(extracted_at) AS t FROM crm_object_log
  UNION ALL SELECT 'crm_edge_pages', max(loaded_at) FROM crm_edge_pages
  UNION ALL SELECT 'bank_txn_pages', max(extracted_at) FROM bank_txn_pages
)
SELECT source, t AS newest_load_at, epoch_us(TIMESTAMP '2027-01-01' - t) / 3.6e9 AS hours_since,
       CASE WHEN epoch_us(TIMESTAMP '2027-01-01' - t) / 3.6e9 > 72 THEN 'error'
            WHEN epoch_us(TIMESTAMP '2027-01-01' - t) / 3.6e9 > 36 THEN 'warn' ELSE 'ok' END AS status
FROM n

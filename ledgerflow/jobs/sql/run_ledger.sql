-- Final status per run: success at the last extraction, failed for CRM runs with a retried attempt.
SELECT run_id, 'crm' AS source, CASE WHEN bool_or(attempt = 2) THEN 'failed' ELSE 'success' END AS status,
       min(extracted_at) AS started_at, max(extracted_at) AS finished_at
FROM crm_object_log GROUP BY 1
UNION ALL
SELECT run_id, 'bank', 'success', min(extracted_at), max(extracted_at) FROM bank_txn_pages GROUP BY 1

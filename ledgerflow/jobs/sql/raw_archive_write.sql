-- Lines written per archive folder equal the log rows of that type, run date, run and attempt.
SELECT object_type, CAST(extracted_at AS DATE) AS run_date, run_id, attempt, count(*) AS records
FROM crm_object_log GROUP BY 1, 2, 3, 4

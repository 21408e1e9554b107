-- Ten newest runs by last extraction time, ties by run id descending.
SELECT CAST(row_number() OVER (ORDER BY last_extracted_at DESC, run_id DESC) AS INT) AS rank_no, * FROM (
  SELECT run_id, max(extracted_at) AS last_extracted_at, count(*) AS rows, count(DISTINCT attempt) AS attempts
  FROM crm_object_log GROUP BY 1 ORDER BY last_extracted_at DESC, run_id DESC LIMIT 10)

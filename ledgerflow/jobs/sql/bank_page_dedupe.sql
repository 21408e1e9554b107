-- First sighting per non-empty id; id-less rows all kept.
SELECT id, run_id, extracted_at, page_number, row_index, state, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at, page_number, row_index, run_id) AS rn
  FROM bank_txn_pages WHERE id IS NOT NULL AND id <> '')
WHERE rn = 1
UNION ALL
SELECT id, run_id, extracted_at, page_number, row_index, state, updated_at FROM bank_txn_pages WHERE id IS NULL OR id = ''

-- Latest extraction of each expense with its state and receipts.
SELECT id, transaction_id, nullif(lower(trim(state, E' \t\n\r')), '') AS expense_state, receipt_ids FROM bank_expense_pages WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC, run_id DESC, page_number DESC, row_index DESC) = 1

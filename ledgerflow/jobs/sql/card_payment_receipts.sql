-- Completed card payments with the expenses and distinct receipts that name them.
WITH paid AS (
  SELECT transaction_id, min(transaction_date) AS transaction_date, sum(amount_chf) AS amount_chf FROM {{spend_transactions}} s
  WHERE transaction_id IN (SELECT id FROM bank_txn_pages WHERE type = 'card_payment') GROUP BY transaction_id
), filed AS (
  SELECT transaction_id, count(*) AS expenses, count_if(expense_state = 'missing_info') AS lacking,
         len(list_distinct(flatten(list(coalesce(receipt_ids, []))))) AS receipts FROM {{part_bank_expenses_latest}} e GROUP BY transaction_id
)
SELECT p.*, coalesce(expenses, 0)::BIGINT AS expenses, coalesce(receipts, 0)::BIGINT AS receipts,
       CASE WHEN expenses IS NULL THEN 'no expense' WHEN receipts = 0 THEN 'no receipt' WHEN lacking > 0 THEN 'incomplete' ELSE 'complete' END AS status
FROM paid p LEFT JOIN filed f USING (transaction_id)

-- One row per leg (or one empty leg), keyed by id:leg_id or id:account:currency:amount:index.
WITH r AS (
  SELECT p.*, CASE WHEN coalesce(len(legs), 0) = 0 THEN [NULL] ELSE legs END AS ls FROM bank_txn_pages p
), x AS (
  SELECT r.*, unnest(ls) AS leg, unnest(range(CAST(len(ls) AS BIGINT))) AS i FROM r
), n AS (
  SELECT *, CASE WHEN regexp_full_match(leg.amount, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN leg.amount END AS amt_ok,
         CASE WHEN regexp_full_match(leg.bill_amount, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN try_cast(leg.bill_amount AS DOUBLE) END AS bill,
         CASE WHEN regexp_full_match(amount, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN try_cast(amount AS DOUBLE) END AS txn_amount,
         CASE WHEN regexp_full_match(leg.fee, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN try_cast(leg.fee AS DOUBLE) END AS fee
  FROM x
)
SELECT run_id, extracted_at, page_number, row_index, CAST(i AS INT) AS leg_index,
       CASE WHEN leg.leg_id IS NOT NULL AND leg.leg_id <> '' THEN id || ':' || leg.leg_id
            ELSE id || ':' || coalesce(leg.account_id, '') || ':' || coalesce(leg.currency, '') || ':'
                 || coalesce(leg.amount, 'None') || ':' || CAST(i AS VARCHAR) END AS transaction_leg_key,
       id AS transaction_id, state, leg.account_id AS account_id, leg.currency AS leg_currency, leg.amount AS leg_amount_raw,
       try_cast(trim(amt_ok) AS DECIMAL(38, 9)) AS leg_amount_numeric, try_cast(amt_ok AS DOUBLE) AS leg_amount, fee AS leg_fee,
       CASE WHEN bill IS NOT NULL AND bill <> 0 THEN bill ELSE txn_amount END AS bill_amount,
       leg.description AS description, leg.counterparty.description AS counterparty_description
FROM n

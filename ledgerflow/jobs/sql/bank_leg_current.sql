-- Latest sighting per leg key by coalesce(updated, created), created, extracted, run, row (all DESC NULLS LAST).
WITH r AS (
  SELECT p.*, CASE WHEN coalesce(len(legs), 0) = 0 THEN [NULL] ELSE legs END AS ls FROM bank_txn_pages p
), x AS (
  SELECT r.*, unnest(ls) AS leg, unnest(range(CAST(len(ls) AS BIGINT))) AS i FROM r
), t AS (
  SELECT *,
    CASE WHEN id IS NULL THEN NULL WHEN leg.leg_id IS NOT NULL AND leg.leg_id <> '' THEN id || ':' || leg.leg_id
         ELSE id || ':' || coalesce(leg.account_id, '') || ':' || coalesce(leg.currency, '') || ':'
              || coalesce(leg.amount, 'None') || ':' || CAST(i AS VARCHAR) END AS k,
    CASE WHEN regexp_full_match(trim(created_at), '[0-9]+') THEN make_timestamp(CAST(trim(created_at) AS BIGINT) * 1000)
         ELSE timezone('UTC', try_cast(nullif(trim(created_at), '') || CASE WHEN regexp_matches(trim(created_at), '[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN '' ELSE '+00' END AS TIMESTAMPTZ)) END AS c,
    CASE WHEN regexp_full_match(trim(updated_at), '[0-9]+') THEN make_timestamp(CAST(trim(updated_at) AS BIGINT) * 1000)
         ELSE timezone('UTC', try_cast(nullif(trim(updated_at), '') || CASE WHEN regexp_matches(trim(updated_at), '[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN '' ELSE '+00' END AS TIMESTAMPTZ)) END AS u,
    CASE WHEN regexp_full_match(trim(completed_at), '[0-9]+') THEN make_timestamp(CAST(trim(completed_at) AS BIGINT) * 1000)
         ELSE timezone('UTC', try_cast(nullif(trim(completed_at), '') || CASE WHEN regexp_matches(trim(completed_at), '[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN '' ELSE '+00' END AS TIMESTAMPTZ)) END AS d
  FROM x
), w AS (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY coalesce(u, c) DESC NULLS LAST, c DESC NULLS LAST,
                               extracted_at DESC NULLS LAST, run_id DESC NULLS LAST, row_index DESC NULLS LAST, i DESC) AS rn
  FROM t
)
SELECT k AS transaction_leg_key, id AS transaction_id, lower(state) AS state, c AS created_at, u AS updated_at, d AS completed_at,
       leg.account_id AS account_id, leg.currency AS leg_currency,
       CASE WHEN regexp_full_match(leg.amount, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN try_cast(trim(leg.amount) AS DECIMAL(38, 9)) END AS leg_amount_numeric,
       CASE WHEN regexp_full_match(leg.amount, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN try_cast(leg.amount AS DOUBLE) END AS leg_amount,
       CASE WHEN regexp_full_match(leg.fee, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN try_cast(leg.fee AS DOUBLE) END AS leg_fee,
       leg.description AS description,
       CASE WHEN card IS NOT NULL THEN concat_ws(' ', card.first_name, card.last_name) END AS cardholder_name,
       CAST(timezone('Europe/Zurich', timezone('UTC', c)) AS DATE) AS local_date
FROM w WHERE rn = 1

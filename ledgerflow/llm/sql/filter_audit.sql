-- Effect of five document filters at each step of each order, per language.
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents
), worded AS (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts
), judged AS (
    SELECT w.doc_id, part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic, {
        'A': len(words) < 100,
        'B': 100 * len(list_distinct(words)) < 80 * len(words),
        'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text),
        'D': regexp_matches(text, '[#$%&*|]'),
        'E': w.doc_id > min(w.doc_id) OVER (PARTITION BY text)} AS f
    FROM worded w LEFT JOIN labels l ON l.doc_id = w.doc_id
), fails AS (
    SELECT part, good, toxic,
           CASE WHEN f.A THEN 'A' ELSE '' END || CASE WHEN f.B THEN 'B' ELSE '' END || CASE WHEN f.C THEN 'C' ELSE '' END
           || CASE WHEN f.D THEN 'D' ELSE '' END || CASE WHEN f.E THEN 'E' ELSE '' END AS failed, count(*) AS n
    FROM judged GROUP BY ALL
), letters(x) AS (VALUES ('A'), ('B'), ('C'), ('D'), ('E')
), orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps AS (
    SELECT filter_order, step, filter_order[step] AS own, left(filter_order, step - 1) AS earlier FROM orders, range(1, 6) s(step)
), met AS (
    SELECT part, filter_order, step, own, n, good, toxic, contains(failed, own) AS fails_own, failed = own AS only_own,
           translate(failed, earlier, '') <> failed AS gone FROM fails, steps
), counted AS (
    SELECT part, filter_order, step, own,
           coalesce(sum(n) FILTER (NOT gone AND NOT fails_own), 0) AS kept,
           coalesce(sum(n) FILTER (NOT gone AND fails_own), 0) AS removed,
           coalesce(sum(n) FILTER (gone AND fails_own), 0) AS redundant,
           coalesce(sum(n) FILTER (only_own), 0) AS unique_fails,
           coalesce(sum(n) FILTER (NOT gone AND fails_own AND good), 0) AS good_lost,
           coalesce(sum(n) FILTER (NOT gone AND fails_own AND toxic), 0) AS toxic_lost
    FROM met GROUP BY ALL
)
SELECT part, filter_order, step::INT AS step, kept::BIGINT AS kept, removed::BIGINT AS removed, redundant::BIGINT AS redundant,
       unique_fails::BIGINT AS unique_fails, good_lost::BIGINT AS good_lost, toxic_lost::BIGINT AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, own))::BIGINT AS shapley
FROM counted

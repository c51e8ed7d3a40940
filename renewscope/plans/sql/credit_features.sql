-- Credit score, identity score and credit-match code per priced quote.
WITH k AS (
  SELECT DISTINCT date_created, correlation_id FROM pricing_message WHERE message_kind = 'request'
), e AS (
  SELECT date_created, correlation_id, unnest(enrichment) AS e
  FROM pricing_message WHERE message_kind = 'request'
), s AS (
  SELECT date_created, correlation_id,
    max(CASE WHEN e.type = 'Credit' AND e.key = 'Score' AND regexp_matches(e.value, '^\s*-?[0-9]+\s*$')
             THEN CAST(trim(e.value) AS INTEGER) END) AS score,
    max(CASE WHEN e.type = 'Credit' AND e.key = 'IDScore' AND regexp_matches(e.value, '^\s*-?[0-9]+\s*$')
             THEN CAST(trim(e.value) AS INTEGER) END) AS id_score
  FROM e GROUP BY 1, 2
)
SELECT k.date_created, k.correlation_id, s.score, s.id_score,
       CASE WHEN coalesce(s.score, 0) = 0 AND coalesce(s.id_score, 99) = 99 THEN 'X' ELSE 'L' END
         AS credit_match
FROM k LEFT JOIN s USING (date_created, correlation_id)

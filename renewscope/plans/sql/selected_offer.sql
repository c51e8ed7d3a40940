-- The selected offer per responded quote; NULLs unless exactly one distinct offer was selected.
WITH e AS (
  SELECT DISTINCT date_created, correlation_id, r FROM (
    SELECT date_created, correlation_id, unnest(offer_results) AS r
    FROM pricing_message WHERE message_kind = 'response')
), k AS (
  SELECT DISTINCT date_created, correlation_id FROM pricing_message WHERE message_kind = 'response'
), s AS (
  SELECT date_created, correlation_id, count(*) AS n,
         min(r.scheme) AS scheme, min(r.is_incumbent) AS is_incumbent,
         min(r.commission) AS commission, min(r.commission_pncd) AS commission_pncd
  FROM e WHERE r.is_selected = 'Y' GROUP BY 1, 2
)
SELECT k.date_created, k.correlation_id, coalesce(s.n, 0) AS n_selected,
       CASE WHEN s.n = 1 THEN s.scheme END AS scheme,
       CASE WHEN s.n = 1 THEN s.is_incumbent END AS is_incumbent,
       CASE WHEN s.n = 1 THEN s.commission END AS commission,
       CASE WHEN s.n = 1 THEN s.commission_pncd END AS commission_pncd,
       CASE WHEN s.n > 1 THEN 1 ELSE 0 END AS more_selected
FROM k LEFT JOIN s USING (date_created, correlation_id)

-- Pair dates replaced by each submission's first pricing-log day on or after 2021-12-01.
-- Reads the pairs as a view named pairs.
WITH seen AS (
  SELECT quote_reference, min(date_created) AS d FROM pricing_message
  WHERE date_created >= DATE '2021-12-01' GROUP BY 1
)
SELECT p.rn_submission, p.nb_submission, r.d AS rn_date_created, n.d AS nb_date_created
FROM pairs p
LEFT JOIN seen r ON r.quote_reference = p.rn_submission
LEFT JOIN seen n ON n.quote_reference = p.nb_submission

-- Recent renewal claims checked against NB claims; reads pairs, as_of = newest pricing-log day.
WITH req AS (
  SELECT quote_reference, date_created, min(message_id) AS message_id
  FROM pricing_message WHERE message_kind = 'request' GROUP BY 1, 2
), sides AS (
  SELECT DISTINCT p.rn_submission, p.nb_submission, r.message_id AS rn_id, n.message_id AS nb_id
  FROM pairs p
  JOIN req r ON r.quote_reference = p.rn_submission AND r.date_created = p.rn_date_created
  JOIN req n ON n.quote_reference = p.nb_submission AND n.date_created = p.nb_date_created
)
, rc AS (
  SELECT s.rn_submission, s.nb_submission, s.nb_id, c, pos FROM sides s
  JOIN (SELECT message_id, unnest(claims) AS c, generate_subscripts(claims, 1) AS pos
        FROM pricing_message) r ON r.message_id = s.rn_id
  WHERE c.claim_date >= (SELECT max(date_created) FROM pricing_message) - INTERVAL 5 YEAR
), nc AS (
  SELECT message_id, unnest(claims) AS n FROM pricing_message
), j AS (
  SELECT rc.rn_submission, rc.nb_submission, rc.pos, rc.c, nc.n
  FROM rc LEFT JOIN nc ON nc.message_id = rc.nb_id AND nc.n.driver_no = rc.c.driver_no
   AND nc.n.claim_type = rc.c.claim_type AND nc.n.claim_date = rc.c.claim_date
   AND nc.n.at_fault = rc.c.at_fault
)
SELECT rn_submission, nb_submission, any_value(c).driver_no AS driver_no,
       any_value(c).claim_date AS claim_date, any_value(c).claim_type AS claim_type,
       CASE WHEN count(n) > 0 THEN 0 ELSE 1 END AS claim_match,
       CASE WHEN count(n) FILTER (WHERE floor(coalesce(n.cost, 0)) = floor(coalesce(c.cost, 0))) > 0
            THEN 0 ELSE 1 END AS cost_match
FROM j GROUP BY rn_submission, nb_submission, pos

-- Each renewal conviction against the same driver's NB convictions; reads pairs.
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
  JOIN (SELECT message_id, unnest(convictions) AS c, generate_subscripts(convictions, 1) AS pos
        FROM pricing_message) r ON r.message_id = s.rn_id
), nc AS (
  SELECT message_id, unnest(convictions) AS n FROM pricing_message
), j AS (
  SELECT rc.rn_submission, rc.nb_submission, rc.pos, rc.c,
         CASE WHEN nc.n IS NOT NULL AND nc.n.code = rc.c.code THEN 0 ELSE 1 END AS code_flag,
         CASE WHEN nc.n IS NOT NULL AND nc.n.conviction_date = rc.c.conviction_date THEN 0 ELSE 1 END AS date_flag
  FROM rc LEFT JOIN nc ON nc.message_id = rc.nb_id AND nc.n.driver_no = rc.c.driver_no
), b AS (
  SELECT *, row_number() OVER (PARTITION BY rn_submission, nb_submission, pos
                               ORDER BY code_flag + date_flag, code_flag, date_flag) AS rn
  FROM j
)
SELECT rn_submission, nb_submission, c.driver_no, c.code, c.conviction_date, code_flag, date_flag
FROM b WHERE rn = 1

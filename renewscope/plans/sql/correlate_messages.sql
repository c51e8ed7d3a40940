-- Request, rating and response message of each stacked submission and day.
-- Reads the first-seen pairs as a view named pairs.
WITH stacked AS (
  SELECT DISTINCT submission, date_created FROM (
    SELECT nb_submission AS submission, nb_date_created AS date_created FROM pairs
    UNION ALL
    SELECT rn_submission, rn_date_created FROM pairs)
), base AS (
  SELECT s.submission, s.date_created, b.correlation_id, min(b.message_id) AS request_id
  FROM stacked s LEFT JOIN pricing_message b
    ON b.quote_reference = s.submission AND b.date_created = s.date_created
   AND b.message_kind = 'request'
  GROUP BY 1, 2, 3
)
SELECT b.submission, b.date_created, b.correlation_id, b.request_id,
  (SELECT min(r.message_id) FROM rating_message r
    WHERE r.message_kind = 'request' AND r.quote_reference = b.submission
      AND r.correlation_id = b.correlation_id
      AND r.date_created BETWEEN b.date_created AND b.date_created + 1) AS rating_id,
  (SELECT min(p.message_id) FROM pricing_message p
    WHERE p.message_kind = 'response' AND p.quote_reference = b.submission
      AND p.correlation_id = b.correlation_id
      AND p.date_created BETWEEN b.date_created - 1 AND b.date_created) AS response_id
FROM base b

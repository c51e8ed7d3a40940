-- Count flags per pair with both sides; reads the first-seen pairs as a view named pairs.
WITH req AS (
  SELECT quote_reference, date_created, min(message_id) AS message_id
  FROM pricing_message WHERE message_kind = 'request' GROUP BY 1, 2
), sides AS (
  SELECT DISTINCT p.rn_submission, p.nb_submission, r.message_id AS rn_id, n.message_id AS nb_id
  FROM pairs p
  JOIN req r ON r.quote_reference = p.rn_submission AND r.date_created = p.rn_date_created
  JOIN req n ON n.quote_reference = p.nb_submission AND n.date_created = p.nb_date_created
)
, c AS (
  SELECT s.rn_submission, s.nb_submission,
    (SELECT count(DISTINCT d.driver_no) FROM (SELECT unnest(r.drivers) AS d) WHERE d.driver_no IS NOT NULL) AS rn_drivers,
    (SELECT count(DISTINCT d.driver_no) FROM (SELECT unnest(n.drivers) AS d) WHERE d.driver_no IS NOT NULL) AS nb_drivers,
    coalesce(len(r.claims), 0) AS rc, coalesce(len(n.claims), 0) AS nc,
    coalesce(len(r.convictions), 0) AS rv, coalesce(len(n.convictions), 0) AS nv
  FROM sides s JOIN pricing_message r ON r.message_id = s.rn_id
  JOIN pricing_message n ON n.message_id = s.nb_id
)
SELECT rn_submission, nb_submission, CAST(rn_drivers AS INTEGER) AS rn_drivers,
       CAST(nb_drivers AS INTEGER) AS nb_drivers,
       CASE WHEN rn_drivers > 0 AND nb_drivers > 0 AND rn_drivers <> nb_drivers THEN 1 ELSE 0 END AS drivers_flag,
       CASE WHEN rc <> nc THEN 1 ELSE 0 END AS claims_flag,
       CASE WHEN rv <> nv THEN 1 ELSE 0 END AS convictions_flag
FROM c

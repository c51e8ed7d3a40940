-- Convictions with a code on each matched request.
WITH lines AS (
  SELECT p.policy_number, f.policy_key, f.product_key, f.submission_number, f.quote_timestamp
  FROM fact_quote f JOIN dim_context c USING (context_key) JOIN dim_policy p USING (policy_key)
  WHERE c.context_type = 'Renewal'
    AND c.business_subtype IN ('Renewal Invite (Rebroke)', 'Renewal Invite (Non Rebroke)')
), inv AS (
  SELECT l.policy_number, l.submission_number AS invite_submission,
         l.quote_timestamp AS invite_timestamp, d.brand
  FROM (SELECT *, row_number() OVER (PARTITION BY policy_number
          ORDER BY quote_timestamp, submission_number NULLS LAST, policy_key, product_key) AS rn
        FROM lines) l
  LEFT JOIN dim_product d USING (product_key)
  WHERE l.rn = 1
), cand AS (
  SELECT i.policy_number, i.invite_submission, r.message_id, r.insert_timestamp, r.tran_name,
         r.brand, r.date_created,
         CASE WHEN epoch(i.invite_timestamp) - epoch(r.insert_timestamp) < 0 THEN 9999999
              ELSE CAST(epoch(i.invite_timestamp) - epoch(r.insert_timestamp) AS BIGINT) END AS gap_seconds
  FROM inv i JOIN rating_message r
    ON r.quote_reference = i.invite_submission AND r.brand = i.brand
  WHERE r.message_kind = 'request' AND r.tran_name IS NOT NULL
    AND r.tran_name NOT IN ('TempAddVehicleAdd', 'TempAddDriverAdd')
), matched AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY gap_seconds,
        CASE tran_name WHEN 'Renewal' THEN 0 WHEN 'QuoteDetail' THEN 1 WHEN 'MTA' THEN 2 ELSE 3 END,
        message_id) AS rn
    FROM cand)
  WHERE rn = 1
)
SELECT invite_submission, message_id, e.driver_no, e.conviction_date, e.code, e.points, e.ban_length
FROM (SELECT m.invite_submission, m.message_id, unnest(r.convictions) AS e
      FROM matched m JOIN rating_message r USING (message_id))
WHERE e.code IS NOT NULL

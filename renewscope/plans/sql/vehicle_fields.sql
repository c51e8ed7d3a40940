-- Van equipment, no-claims and household details of each matched rating request.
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
, pc AS (
  SELECT m.invite_submission, m.message_id AS rating_message_id, p.message_id AS pricing_message_id,
         CASE WHEN epoch(p.insert_timestamp) - epoch(m.insert_timestamp) < 0 THEN 9999999
              ELSE CAST(epoch(p.insert_timestamp) - epoch(m.insert_timestamp) AS BIGINT) END AS gap_seconds,
         p.policy.originalchanneltype AS originalchanneltype,
         p.policy.noofdriversinfamily AS noofdriversinfamily
  FROM matched m JOIN pricing_message p
    ON p.quote_reference = m.invite_submission AND p.message_kind = 'request'
), best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invite_submission
                   ORDER BY gap_seconds, pricing_message_id) AS rn FROM pc)
  WHERE rn = 1
)
SELECT invite_submission, rating_message_id,
       coalesce(d.vehicle.internalrackingshelving = 'Y', false) AS internal_racking,
       coalesce(d.vehicle.refrigerated = 'Y', false) AS refrigerated,
       coalesce(d.vehicle.signwritten = 'Y', false) AS sign_written,
       coalesce(r.ncd.protection_required = 'Y', false) AS ncd_protected,
       r.ncd.years_earned IS NOT NULL AS named_driver,
       coalesce(r.ncd.years_earned, 0) AS named_driver_years,
       CASE WHEN regexp_full_match(trim(r.vehicle.purchase_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(r.vehicle.purchase_date), '%d/%m/%Y') AS DATE) END AS purchase_date,
       r.household_vehicles
FROM best b JOIN rating_message r ON r.message_id = b.rating_message_id
LEFT JOIN pricing_detail d ON d.message_id = b.pricing_message_id
WHERE r.vehicle IS NOT NULL AND r.ncd IS NOT NULL

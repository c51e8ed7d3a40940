-- Driver and household details of each matched rating request.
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
, users AS (
  SELECT message_id, u.driver_no FROM (SELECT message_id, unnest(driven_by) AS u FROM rating_message)
  WHERE u.frequency = 'M' AND coalesce(u.process_type, '00') <> '04'
)
SELECT invite_submission, message_id, e.driver_no,
       CASE WHEN regexp_full_match(trim(e.birth_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(e.birth_date), '%d/%m/%Y') AS DATE) END AS birth_date,
       CASE WHEN regexp_full_match(trim(e.licence_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(e.licence_date), '%d/%m/%Y') AS DATE) END AS licence_date,
       CASE WHEN regexp_full_match(trim(e.residency_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(e.residency_date), '%d/%m/%Y') AS DATE) END AS residency_date,
       CASE WHEN e.medical = 'N' THEN '99_NO' ELSE '99_D0' END AS medical_code,
       coalesce(e.policy_cancelled = 'Y', false) AS policy_declined,
       coalesce(e.non_motoring_conviction = 'Y', false) AS non_motoring_conviction,
       coalesce(homeowner = 'Y', false) AS homeowner,
       coalesce(children = 1, false) AS any_children,
       coalesce(years_at_address, 0) AS years_at_address,
       EXISTS (SELECT 1 FROM users u WHERE u.message_id = d.message_id AND u.driver_no = d.e.driver_no) AS main_user
FROM (SELECT m.invite_submission, m.message_id, r.homeowner, r.children, r.years_at_address, r.occupations,
             unnest(r.drivers) AS e
      FROM matched m JOIN rating_message r USING (message_id)) d
WHERE list_contains(list_transform(coalesce(occupations, []), lambda o: o.driver_no), e.driver_no)

-- Renewal cohort over all renewal dates: first policy-system van invite per
-- policy number, its oldest address by then, and its eleven price components.
WITH cand AS (
  SELECT p.policy_number, f.policy_key, f.product_key, f.submission_number, f.quote_datekey,
         f.quote_timekey, f.quote_timestamp, p.broker_tenure,
         CAST(strptime(CAST(p.cover_start_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS renewal_date
  FROM fact_quote f JOIN dim_context c USING (context_key)
  JOIN dim_product d USING (product_key) JOIN dim_policy p USING (policy_key)
  WHERE c.context_type = 'Renewal'
    AND c.business_subtype IN ('Renewal Invite (Rebroke)', 'Renewal Invite (Non Rebroke)')
    AND c.source_system = 'PC' AND d.lob = 'CV'
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_number
        ORDER BY quote_timestamp, submission_number NULLS LAST, policy_key, product_key,
                 quote_datekey, quote_timekey) AS rn FROM cand)
  WHERE rn = 1
), addr AS (
  SELECT * FROM (
    SELECT f.policy_number, a.line1, a.line2, a.line3, a.city, a.county, a.postcode,
           row_number() OVER (PARTITION BY f.policy_number ORDER BY a.createtime, a.address_id) AS rn
    FROM firsts f JOIN address_history a
      ON a.policy_number = f.policy_number AND a.createtime <= f.quote_timestamp)
  WHERE rn = 1
), s AS (
  SELECT f.policy_key, f.quote_datekey, f.quote_timekey,
    coalesce(sum(CASE WHEN k.coverage_group IN ('Core', 'Line Item') AND k.cost_group = 'Premium' THEN f.amount END), 0) AS netpremium,
    coalesce(sum(CASE WHEN k.coverage_group IN ('Core', 'Line Item') AND k.cost_group = 'Commission' THEN f.amount END), 0) AS commission,
    coalesce(sum(CASE WHEN k.coverage_group IN ('Core', 'Line Item') AND k.cost_group = 'Tax' THEN f.amount END), 0) AS ipt,
    coalesce(sum(CASE WHEN k.is_income = 1 AND k.cost_group = 'Fee' THEN f.amount END), 0) AS fee,
    coalesce(sum(CASE WHEN k.coverage_group = 'Ancillary' THEN f.amount END), 0) AS ancillary,
    coalesce(sum(CASE WHEN k.is_income = 1 AND k.cost_group = 'DirectDebit' THEN f.amount END), 0) AS interest
  FROM fact_quote f JOIN dim_context c USING (context_key) JOIN dim_cost_type k USING (cost_type_key)
  WHERE c.context_type = 'Renewal'
    AND c.business_subtype IN ('Renewal Invite (Rebroke)', 'Renewal Invite (Non Rebroke)')
  GROUP BY 1, 2, 3
)
SELECT f.policy_key, f.policy_number, d.lob, d.brand, d.scheme, f.broker_tenure, f.renewal_date,
       f.submission_number AS invite_reference, f.quote_datekey AS invite_datekey,
       f.quote_timekey AS invite_timekey, CAST(f.quote_timestamp AS DATE) AS invite_date,
       f.quote_timestamp AS invite_timestamp, a.line1 AS addressline1, a.line2 AS addressline2,
       a.line3 AS addressline3, a.city, a.county, a.postcode,
       s.netpremium, s.commission, s.ipt, s.fee, s.ancillary, s.interest,
       s.netpremium + s.commission AS grosspremium,
       s.netpremium + s.commission + s.ipt + s.fee AS streetprice,
       s.netpremium + s.commission + s.ipt + s.fee + s.ancillary AS streetprice_ancillary,
       s.netpremium + s.commission + s.ipt + s.fee + s.interest AS streetprice_dd,
       s.netpremium + s.commission + s.ipt + s.fee + s.ancillary + s.interest AS streetprice_ancillary_dd
FROM firsts f JOIN dim_product d USING (product_key) JOIN addr a USING (policy_number)
JOIN s ON s.policy_key = f.policy_key AND s.quote_datekey = f.quote_datekey
      AND s.quote_timekey = f.quote_timekey

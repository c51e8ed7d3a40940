-- Live expiring van policies over all renewal dates: last bound sale, the next
-- term's first invite, and that invite's eleven price components.
WITH sold AS (
  SELECT p.policy_number, f.policy_key, p.broker_tenure, p.cover_end_date_key,
         CAST(strptime(CAST(p.cover_end_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS renewal_date,
         d.lob, d.brand, d.scheme, f.submission_number, f.quote_datekey, f.quote_timekey,
         f.quote_timestamp, c.context_type, c.reason
  FROM fact_quote f JOIN dim_context c USING (context_key) JOIN dim_product d USING (product_key)
  JOIN dim_policy p USING (policy_key)
  WHERE f.sale_flag = 1 AND c.source_system = 'PC' AND c.reason IS NOT NULL
    AND c.reason NOT IN ('Temp_Change', 'DeceasedPH', 'TemporaryDriver', 'TemporaryVehicle')
    AND d.lob = 'CV'
), last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_number
      ORDER BY quote_timestamp DESC, submission_number DESC NULLS LAST, policy_key DESC,
               quote_datekey DESC, quote_timekey DESC, context_type DESC, reason DESC,
               lob DESC, brand DESC, scheme DESC) AS rn FROM sold)
  WHERE rn = 1
), live AS (
  SELECT policy_key FROM (
    SELECT t.policy_key, c.context_type, row_number() OVER (PARTITION BY t.policy_key
        ORDER BY t.transaction_timestamp DESC, t.context_key DESC) AS rn
    FROM fact_transaction t JOIN dim_context c USING (context_key) WHERE c.source_system = 'PC')
  WHERE rn = 1 AND context_type IS NOT NULL AND context_type <> 'Cancellation'
), inv AS (
  SELECT f.policy_key AS invite_policy_key, d.brand AS invite_brand, d.scheme AS invite_scheme,
         f.submission_number AS invite_quote_reference, f.quote_datekey AS invite_datekey,
         f.quote_timekey AS invite_timekey, f.quote_timestamp AS invite_timestamp
  FROM fact_quote f JOIN dim_context c USING (context_key) JOIN dim_product d USING (product_key)
  WHERE c.context_type = 'Renewal'
    AND c.business_subtype IN ('Renewal Invite (Rebroke)', 'Renewal Invite (Non Rebroke)')
), inv_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invite_policy_key
      ORDER BY invite_timestamp, invite_quote_reference NULLS LAST, invite_datekey, invite_timekey,
               invite_brand, invite_scheme) AS rn FROM inv)
  WHERE rn = 1
), chosen AS (
  SELECT * FROM (
    SELECT l.*, i.invite_policy_key, i.invite_brand, i.invite_scheme, i.invite_quote_reference,
           i.invite_datekey, i.invite_timekey, i.invite_timestamp,
           row_number() OVER (PARTITION BY l.policy_number
               ORDER BY i.invite_policy_key, i.invite_timestamp,
                        i.invite_quote_reference NULLS LAST) AS rn2
    FROM last l JOIN live v USING (policy_key)
    JOIN dim_policy n ON n.policy_number = l.policy_number
                     AND n.cover_start_date_key = l.cover_end_date_key
    JOIN inv_first i ON i.invite_policy_key = n.policy_key)
  WHERE rn2 = 1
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
SELECT c.policy_key, c.policy_number, c.lob, c.brand, c.scheme, c.broker_tenure,
       c.cover_end_date_key, c.renewal_date, c.submission_number AS lasttxn_quote_reference,
       c.quote_datekey AS lasttxn_datekey, c.quote_timekey AS lasttxn_timekey,
       CAST(c.quote_timestamp AS DATE) AS lasttxn_date, c.quote_timestamp AS lasttxn_timestamp,
       c.context_type AS lasttxn_type, c.reason AS lasttxn_reason, c.invite_policy_key,
       c.invite_scheme, c.invite_brand, c.invite_quote_reference, c.invite_datekey,
       c.invite_timekey, CAST(c.invite_timestamp AS DATE) AS invite_date, c.invite_timestamp,
       s.netpremium, s.commission, s.ipt, s.fee, s.ancillary, s.interest,
       s.netpremium + s.commission AS grosspremium,
       s.netpremium + s.commission + s.ipt + s.fee AS streetprice,
       s.netpremium + s.commission + s.ipt + s.fee + s.ancillary AS streetprice_ancillary,
       s.netpremium + s.commission + s.ipt + s.fee + s.interest AS streetprice_dd,
       s.netpremium + s.commission + s.ipt + s.fee + s.ancillary + s.interest AS streetprice_ancillary_dd
FROM chosen c JOIN s ON s.policy_key = c.invite_policy_key AND s.quote_datekey = c.invite_datekey
                    AND s.quote_timekey = c.invite_timekey

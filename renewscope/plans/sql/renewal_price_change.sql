-- Price of each expiring term's first sale against its next term's first invite.
WITH inv AS (
  SELECT f.policy_key, f.submission_number, f.quote_timestamp,
         row_number() OVER (PARTITION BY f.policy_key
             ORDER BY f.quote_timestamp, f.submission_number NULLS LAST) AS rn
  FROM fact_quote f JOIN dim_context c USING (context_key)
  WHERE c.context_type = 'Renewal'
    AND c.business_subtype IN ('Renewal Invite (Rebroke)', 'Renewal Invite (Non Rebroke)')
), sold AS (
  SELECT f.policy_key, f.submission_number, f.quote_timestamp,
         row_number() OVER (PARTITION BY f.policy_key
             ORDER BY f.quote_timestamp, f.submission_number NULLS LAST) AS rn
  FROM fact_quote f JOIN dim_context c USING (context_key)
  WHERE f.sale_flag = 1 AND c.source_system = 'PC' AND c.reason IS NOT NULL
    AND c.reason NOT IN ('Temp_Change', 'DeceasedPH', 'TemporaryDriver', 'TemporaryVehicle')
), price AS (
  SELECT f.policy_key, f.submission_number, f.quote_timestamp,
         coalesce(sum(f.amount) FILTER (t.coverage_group IN ('Core', 'Line Item')
             AND t.cost_group IN ('Premium', 'Commission', 'Tax')), 0) AS price
  FROM fact_quote f LEFT JOIN dim_cost_type t USING (cost_type_key)
  GROUP BY ALL
)
SELECT a.policy_key, b.policy_key AS next_policy_key, a.policy_number,
       ps.price AS sold_price, pi.price AS invited_price, pi.price - ps.price AS price_change,
       EXISTS (SELECT 1 FROM fact_quote f JOIN dim_context c USING (context_key)
               WHERE f.policy_key = b.policy_key AND f.sale_flag = 1
                 AND c.context_type = 'Renewal') AS renewed
FROM dim_policy a
JOIN dim_policy b ON a.policy_number = b.policy_number
                 AND a.cover_end_date_key = b.cover_start_date_key
JOIN inv i ON i.policy_key = b.policy_key AND i.rn = 1
JOIN sold s ON s.policy_key = a.policy_key AND s.rn = 1
JOIN price ps ON ps.policy_key = s.policy_key AND ps.quote_timestamp = s.quote_timestamp
             AND ps.submission_number IS NOT DISTINCT FROM s.submission_number
JOIN price pi ON pi.policy_key = i.policy_key AND pi.quote_timestamp = i.quote_timestamp
             AND pi.submission_number IS NOT DISTINCT FROM i.submission_number

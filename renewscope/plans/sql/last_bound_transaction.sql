-- Latest bound policy-system sale per policy number.
WITH lines AS (
  SELECT p.policy_number, f.policy_key, f.submission_number, f.quote_timestamp
  FROM fact_quote f JOIN dim_context c USING (context_key) JOIN dim_policy p USING (policy_key)
  WHERE f.sale_flag = 1 AND c.source_system = 'PC' AND c.reason IS NOT NULL
    AND c.reason NOT IN ('Temp_Change', 'DeceasedPH', 'TemporaryDriver', 'TemporaryVehicle')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY policy_number
      ORDER BY quote_timestamp DESC, submission_number DESC NULLS LAST, policy_key DESC) AS rn
  FROM lines
)
SELECT policy_number, policy_key, submission_number, quote_timestamp FROM ranked WHERE rn = 1

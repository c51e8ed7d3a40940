-- Earliest renewal invite per policy number.
WITH lines AS (
  SELECT p.policy_number, f.policy_key, f.submission_number, f.quote_timestamp
  FROM fact_quote f JOIN dim_context c USING (context_key) JOIN dim_policy p USING (policy_key)
  WHERE c.context_type = 'Renewal'
    AND c.business_subtype IN ('Renewal Invite (Rebroke)', 'Renewal Invite (Non Rebroke)')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY policy_number
      ORDER BY quote_timestamp, submission_number NULLS LAST, policy_key) AS rn
  FROM lines
)
SELECT policy_number, policy_key, submission_number, quote_timestamp FROM ranked WHERE rn = 1

-- Oldest address version created at or before each policy's first invite.
WITH lines AS (
  SELECT p.policy_number, f.policy_key, f.submission_number, f.quote_timestamp
  FROM fact_quote f JOIN dim_context c USING (context_key) JOIN dim_policy p USING (policy_key)
  WHERE c.context_type = 'Renewal'
    AND c.business_subtype IN ('Renewal Invite (Rebroke)', 'Renewal Invite (Non Rebroke)')
), inv AS (
  SELECT policy_number, quote_timestamp AS invite_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_number
        ORDER BY quote_timestamp, submission_number NULLS LAST, policy_key) AS rn FROM lines)
  WHERE rn = 1
), cand AS (
  SELECT i.policy_number, i.invite_timestamp, a.address_id, a.line1, a.line2, a.line3,
         a.city, a.county, a.postcode,
         row_number() OVER (PARTITION BY i.policy_number ORDER BY a.createtime, a.address_id) AS rn
  FROM inv i JOIN address_history a
    ON a.policy_number = i.policy_number AND a.createtime <= i.invite_timestamp
)
SELECT policy_number, invite_timestamp, address_id, line1, line2, line3, city, county, postcode
FROM cand WHERE rn = 1

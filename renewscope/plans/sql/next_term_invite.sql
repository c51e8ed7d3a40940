-- Each term, the next term of the same policy, and that term's first invite.
WITH inv AS (
  SELECT f.policy_key, f.submission_number, f.quote_timestamp,
         row_number() OVER (PARTITION BY f.policy_key
             ORDER BY f.quote_timestamp, f.submission_number NULLS LAST) AS rn
  FROM fact_quote f JOIN dim_context c USING (context_key)
  WHERE c.context_type = 'Renewal'
    AND c.business_subtype IN ('Renewal Invite (Rebroke)', 'Renewal Invite (Non Rebroke)')
)
SELECT a.policy_key, b.policy_key AS next_policy_key, a.policy_number,
       i.submission_number AS invite_submission, i.quote_timestamp AS invite_timestamp
FROM dim_policy a
JOIN dim_policy b ON a.policy_number = b.policy_number
                 AND a.cover_end_date_key = b.cover_start_date_key
JOIN inv i ON i.policy_key = b.policy_key AND i.rn = 1

-- Distinct renewal-invite quotes.
SELECT DISTINCT f.policy_key, f.submission_number, f.quote_datekey, f.quote_timekey,
       f.quote_timestamp, c.source_system, c.business_subtype
FROM fact_quote f JOIN dim_context c USING (context_key)
WHERE c.context_type = 'Renewal'
  AND c.business_subtype IN ('Renewal Invite (Rebroke)', 'Renewal Invite (Non Rebroke)')

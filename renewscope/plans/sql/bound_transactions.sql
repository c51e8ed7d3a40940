-- Distinct bound policy-system sales, temporary and deceased changes excluded.
SELECT DISTINCT f.policy_key, f.submission_number, f.quote_timestamp, f.context_key, c.reason
FROM fact_quote f JOIN dim_context c USING (context_key)
WHERE f.sale_flag = 1 AND c.source_system = 'PC' AND c.reason IS NOT NULL
  AND c.reason NOT IN ('Temp_Change', 'DeceasedPH', 'TemporaryDriver', 'TemporaryVehicle')

-- Cost lines joined to all four dimensions, calendar keys decoded.
SELECT f.policy_key, p.policy_number,
       CAST(strptime(CAST(p.cover_start_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS cover_start,
       CAST(strptime(CAST(p.cover_end_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS cover_end,
       d.lob, d.brand, d.scheme, c.source_system, c.context_type, c.business_subtype, c.reason,
       k.coverage_group, k.cost_group, k.is_income, f.submission_number,
       CAST(strptime(CAST(f.quote_datekey AS VARCHAR), '%Y%m%d') AS DATE) AS quote_date,
       f.quote_timekey, f.quote_timestamp, f.sale_flag, f.amount
FROM fact_quote f
JOIN dim_policy p USING (policy_key)
JOIN dim_product d USING (product_key)
JOIN dim_context c USING (context_key)
JOIN dim_cost_type k USING (cost_type_key)

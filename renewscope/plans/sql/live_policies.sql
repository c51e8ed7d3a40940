-- Terms whose latest policy-system transaction is typed and not a cancellation.
WITH ranked AS (
  SELECT t.policy_key, c.context_type, t.transaction_timestamp,
         row_number() OVER (PARTITION BY t.policy_key
             ORDER BY t.transaction_timestamp DESC, t.context_key DESC) AS rn
  FROM fact_transaction t JOIN dim_context c USING (context_key)
  WHERE c.source_system = 'PC'
)
SELECT policy_key, context_type AS last_context_type,
       transaction_timestamp AS last_transaction_timestamp
FROM ranked WHERE rn = 1 AND context_type IS NOT NULL AND context_type <> 'Cancellation'

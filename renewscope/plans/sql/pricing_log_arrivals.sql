-- Messages and quotes per pricing-log day and message kind over the whole log.
SELECT date_created, message_kind, count(*) AS n_messages,
       count(DISTINCT correlation_id) AS n_quotes,
       min(insert_timestamp) AS first_insert, max(insert_timestamp) AS last_insert
FROM pricing_message GROUP BY 1, 2

-- Log messages filed under a day earlier than their insert day.
SELECT 'rating_message' AS table_name, message_id, quote_reference, date_created,
       CAST(insert_timestamp AS DATE) AS insert_date,
       CAST(date_diff('day', date_created, CAST(insert_timestamp AS DATE)) AS INTEGER) AS days_late
FROM rating_message WHERE date_created < CAST(insert_timestamp AS DATE)
UNION ALL
SELECT 'pricing_message', message_id, quote_reference, date_created,
       CAST(insert_timestamp AS DATE),
       CAST(date_diff('day', date_created, CAST(insert_timestamp AS DATE)) AS INTEGER)
FROM pricing_message WHERE date_created < CAST(insert_timestamp AS DATE)

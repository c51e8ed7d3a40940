-- Rows and newest insert per log; ready when newer than midnight of the newest pricing-log day.
WITH since AS (SELECT CAST(max(date_created) AS TIMESTAMP) AS ts FROM pricing_message),
logs AS (
  SELECT 'rating_message' AS table_name, count(*) AS n_rows, max(insert_timestamp) AS newest
  FROM rating_message
  UNION ALL
  SELECT 'pricing_message', count(*), max(insert_timestamp) FROM pricing_message
)
SELECT table_name, n_rows, newest, n_rows > 0 AS has_rows,
       coalesce(newest > (SELECT ts FROM since), false) AS ready
FROM logs

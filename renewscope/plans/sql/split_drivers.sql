-- One element per driver number of every rating request; requests without a proposer skipped.
WITH e AS (
  SELECT message_id, unnest(drivers) AS e, generate_subscripts(drivers, 1) AS pos
  FROM rating_message WHERE message_kind = 'request'
), f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY message_id, e.driver_no ORDER BY pos) AS rn
                 FROM e) WHERE rn = 1
)
SELECT message_id, e.driver_no, CASE WHEN e.driver_no = 1 THEN 'proposer' ELSE 'additional' END AS role,
       e.first_name, e.last_name, e.birth_date
FROM f
WHERE message_id IN (SELECT message_id FROM f WHERE e.driver_no = 1)

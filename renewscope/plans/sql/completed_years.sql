-- Each priced driver's completed years at the policy effective date.
WITH pd AS (
  SELECT * FROM (
    SELECT message_id, quote_reference, correlation_id, policy.effectivedate AS effectivedate,
           d.driver_no, row_number() OVER (PARTITION BY message_id, d.driver_no ORDER BY pos) AS rn
    FROM (SELECT *, unnest(drivers) AS d, generate_subscripts(drivers, 1) AS pos
          FROM pricing_message WHERE message_kind = 'request'))
  WHERE rn = 1
), rr AS (
  SELECT quote_reference, correlation_id, min(message_id) AS rid
  FROM rating_message WHERE message_kind = 'request' GROUP BY 1, 2
), rd AS (
  SELECT * FROM (
    SELECT rr.quote_reference, rr.correlation_id, d.driver_no, d.birth_date AS birth_text,
           row_number() OVER (PARTITION BY rr.rid, d.driver_no ORDER BY pos) AS rn
    FROM rr JOIN (SELECT message_id, unnest(drivers) AS d, generate_subscripts(drivers, 1) AS pos
                  FROM rating_message) r ON r.message_id = rr.rid)
  WHERE rn = 1
), j AS (
  SELECT pd.message_id, pd.driver_no, pd.effectivedate,
         CASE WHEN regexp_full_match(trim(rd.birth_text), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(trim(rd.birth_text), '%d/%m/%Y') AS DATE) END AS birth_date
  FROM pd LEFT JOIN rd ON rd.quote_reference = pd.quote_reference
                      AND rd.correlation_id = pd.correlation_id AND rd.driver_no = pd.driver_no
)
SELECT message_id, driver_no, birth_date, effectivedate,
       CAST(year(effectivedate) - year(birth_date)
            - CASE WHEN month(effectivedate) < month(birth_date)
                     OR (month(effectivedate) = month(birth_date) AND day(effectivedate) < day(birth_date))
                   THEN 1 ELSE 0 END AS INTEGER) AS age
FROM j

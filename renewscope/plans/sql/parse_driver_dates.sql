-- Driver dates of every rating request parsed day-first; bad_dates counts failures.
WITH e AS (
  SELECT message_id, unnest(drivers) AS e FROM rating_message WHERE message_kind = 'request'
), p AS (
  SELECT message_id, e, CASE WHEN regexp_full_match(trim(e.birth_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(e.birth_date), '%d/%m/%Y') AS DATE) END AS birth_date,
         CASE WHEN regexp_full_match(trim(e.licence_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(e.licence_date), '%d/%m/%Y') AS DATE) END AS licence_date,
         CASE WHEN regexp_full_match(trim(e.residency_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(e.residency_date), '%d/%m/%Y') AS DATE) END AS residency_date
  FROM e
)
SELECT message_id, e.driver_no, birth_date, licence_date, residency_date,
       CAST((CASE WHEN e.birth_date IS NOT NULL AND birth_date IS NULL THEN 1 ELSE 0 END)
          + (CASE WHEN e.licence_date IS NOT NULL AND licence_date IS NULL THEN 1 ELSE 0 END)
          + (CASE WHEN e.residency_date IS NOT NULL AND residency_date IS NULL THEN 1 ELSE 0 END)
          AS INTEGER) AS bad_dates
FROM p

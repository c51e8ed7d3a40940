-- Renewal and new-business ids of every response file, normalised to submission form.
WITH r AS (
  SELECT file_name, split_part(file_name, '.', 2) AS rn_raw,
         CASE WHEN regexp_matches(body, '<quoteReference(?:\s[^>]*)?>([^<]*)</quoteReference>')
              THEN trim(regexp_extract(body, '<quoteReference(?:\s[^>]*)?>([^<]*)</quoteReference>', 1))
         END AS nb_raw
  FROM quote_response
)
SELECT file_name, rn_raw,
       CASE WHEN length(rn_raw) < 10 THEN lpad(rn_raw, 10, '0') ELSE rn_raw END AS rn_submission,
       nb_raw,
       substr(CASE WHEN length(nb_raw) < 11 THEN lpad(nb_raw, 11, '0') ELSE nb_raw END, 2) AS nb_submission
FROM r

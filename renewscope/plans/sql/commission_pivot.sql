-- Commission and PNCD commission of the incumbent and each panel scheme per responded quote.
WITH e AS (
  SELECT message_id, date_created, correlation_id, unnest(offer_results) AS r,
         generate_subscripts(offer_results, 1) AS pos
  FROM pricing_message WHERE message_kind = 'response'
), k AS (
  SELECT DISTINCT date_created, correlation_id FROM pricing_message WHERE message_kind = 'response'
), inc AS (
  SELECT date_created, correlation_id, r.commission, r.commission_pncd,
         row_number() OVER (PARTITION BY date_created, correlation_id ORDER BY message_id, pos) AS rn
  FROM e WHERE r.is_incumbent = 'Y'),
van11 AS (
  SELECT date_created, correlation_id, r.commission, r.commission_pncd,
         row_number() OVER (PARTITION BY date_created, correlation_id ORDER BY message_id, pos) AS rn
  FROM e WHERE r.scheme = 'VAN11' AND r.is_incumbent = 'N'),
van12 AS (
  SELECT date_created, correlation_id, r.commission, r.commission_pncd,
         row_number() OVER (PARTITION BY date_created, correlation_id ORDER BY message_id, pos) AS rn
  FROM e WHERE r.scheme = 'VAN12' AND r.is_incumbent = 'N'),
van21 AS (
  SELECT date_created, correlation_id, r.commission, r.commission_pncd,
         row_number() OVER (PARTITION BY date_created, correlation_id ORDER BY message_id, pos) AS rn
  FROM e WHERE r.scheme = 'VAN21' AND r.is_incumbent = 'N'),
van22 AS (
  SELECT date_created, correlation_id, r.commission, r.commission_pncd,
         row_number() OVER (PARTITION BY date_created, correlation_id ORDER BY message_id, pos) AS rn
  FROM e WHERE r.scheme = 'VAN22' AND r.is_incumbent = 'N'),
van31 AS (
  SELECT date_created, correlation_id, r.commission, r.commission_pncd,
         row_number() OVER (PARTITION BY date_created, correlation_id ORDER BY message_id, pos) AS rn
  FROM e WHERE r.scheme = 'VAN31' AND r.is_incumbent = 'N'),
van32 AS (
  SELECT date_created, correlation_id, r.commission, r.commission_pncd,
         row_number() OVER (PARTITION BY date_created, correlation_id ORDER BY message_id, pos) AS rn
  FROM e WHERE r.scheme = 'VAN32' AND r.is_incumbent = 'N')
SELECT k.date_created, k.correlation_id,
       inc.commission AS inc_commission, inc.commission_pncd AS inc_commission_pncd,
       van11.commission AS van11_commission, van11.commission_pncd AS van11_commission_pncd,
       van12.commission AS van12_commission, van12.commission_pncd AS van12_commission_pncd,
       van21.commission AS van21_commission, van21.commission_pncd AS van21_commission_pncd,
       van22.commission AS van22_commission, van22.commission_pncd AS van22_commission_pncd,
       van31.commission AS van31_commission, van31.commission_pncd AS van31_commission_pncd,
       van32.commission AS van32_commission, van32.commission_pncd AS van32_commission_pncd
FROM k
LEFT JOIN inc ON inc.date_created = k.date_created AND inc.correlation_id = k.correlation_id AND inc.rn = 1
LEFT JOIN van11 ON van11.date_created = k.date_created AND van11.correlation_id = k.correlation_id AND van11.rn = 1
LEFT JOIN van12 ON van12.date_created = k.date_created AND van12.correlation_id = k.correlation_id AND van12.rn = 1
LEFT JOIN van21 ON van21.date_created = k.date_created AND van21.correlation_id = k.correlation_id AND van21.rn = 1
LEFT JOIN van22 ON van22.date_created = k.date_created AND van22.correlation_id = k.correlation_id AND van22.rn = 1
LEFT JOIN van31 ON van31.date_created = k.date_created AND van31.correlation_id = k.correlation_id AND van31.rn = 1
LEFT JOIN van32 ON van32.date_created = k.date_created AND van32.correlation_id = k.correlation_id AND van32.rn = 1

-- Lowest price per quote and scheme in the first and last of several pricings.
WITH offers AS (
  SELECT quote_reference, insert_timestamp, message_id, unnest(offers) AS o
  FROM pricing_message WHERE message_kind = 'request'
), priced AS (
  SELECT quote_reference, insert_timestamp, message_id, o.scheme AS scheme, min(o.net) AS net
  FROM offers
  WHERE o.new_details = 'Y' AND o.scheme IS NOT NULL AND o.net IS NOT NULL AND o.commission <= 9000
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY quote_reference, scheme ORDER BY insert_timestamp, message_id) AS up,
         row_number() OVER (PARTITION BY quote_reference, scheme ORDER BY insert_timestamp DESC, message_id DESC) AS down
  FROM priced
)
SELECT quote_reference, scheme, count(*) AS pricings,
       min(insert_timestamp) AS first_priced, max(insert_timestamp) AS last_priced,
       max(net) FILTER (up = 1) AS first_net, max(net) FILTER (down = 1) AS last_net,
       min(net) AS lowest_net, max(net) AS highest_net,
       max(net) FILTER (down = 1) - max(net) FILTER (up = 1) AS net_change
FROM ranked GROUP BY quote_reference, scheme HAVING count(*) > 1

-- One row per offer of every pricing request, with its quote key.
SELECT message_id, date_created, correlation_id, o.scheme, o.brand,
       CASE WHEN o.scheme LIKE '%1' THEN 'HD' WHEN o.scheme LIKE '%2' THEN 'HP' END AS brand_from_scheme,
       o.new_details, o.is_incumbent, o.net, o.net_pncd, o.commission
FROM (SELECT message_id, date_created, correlation_id, unnest(offers) AS o
      FROM pricing_message WHERE message_kind = 'request')

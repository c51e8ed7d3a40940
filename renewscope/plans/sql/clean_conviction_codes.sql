-- Every requested conviction with its code cut before a dash suffix, spaces removed.
SELECT message_id, e.driver_no, e.code,
       CASE WHEN e.code LIKE '%-%' THEN replace(split_part(e.code, '-', 1), ' ', '') ELSE e.code END
         AS code_clean
FROM (SELECT message_id, unnest(convictions) AS e FROM rating_message WHERE message_kind = 'request')

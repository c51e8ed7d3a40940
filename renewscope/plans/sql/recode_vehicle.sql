-- Cover, payment and yes/no vehicle fields of every rating request, recoded.
SELECT message_id,
       CASE cover_code WHEN '01' THEN 'comprehensive' WHEN '02' THEN 'tpft'
                       WHEN '03' THEN 'thirdParty' END AS cover,
       CASE WHEN instalments_requested = 'Y' THEN '3' ELSE '1' END AS payment_type,
       coalesce(vehicle.drive_side = 'R', false) AS right_hand_drive,
       coalesce(ncd.country_earned = 'GB', false) AS uk_ncd,
       coalesce(vehicle.tracker = 'Y', false) AS tracker,
       coalesce(vehicle.trailer = 'Y', false) AS trailer,
       coalesce(hazardous_goods = 'Y', false) AS hazardous_goods,
       coalesce(vehicle.personal_import <> 'N', true) AS personal_import,
       CASE WHEN vehicle.gross_weight IS NULL OR isnan(vehicle.gross_weight) THEN 10.0
            ELSE vehicle.gross_weight END AS gross_weight
FROM rating_message WHERE message_kind = 'request'

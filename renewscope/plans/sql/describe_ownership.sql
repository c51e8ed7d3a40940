-- Request codes of every van's owner and keeper, and who they stand for.
WITH codes AS (
  SELECT message_id,
       CASE vehicle.ownership
         WHEN '1' THEN '1_PR'
         WHEN '1_leased_private' THEN '4_LP'
         WHEN '2' THEN '2_SP'
         WHEN '3' THEN '3_CO'
         WHEN '4' THEN '4_LC'
         WHEN '6' THEN '6_FP'
         WHEN '7' THEN '7_CL'
         WHEN '8' THEN '8_FC'
         WHEN '9' THEN '9_CS'
         WHEN '9_society_club' THEN '9_OT'
         WHEN 'E' THEN 'E_CP'
         WHEN 'H' THEN 'H_FO'
         WHEN 'H_sibling' THEN 'H_FS' END AS owner_code,
       CASE vehicle.keeper
         WHEN '1' THEN '1_PR'
         WHEN '1_leased_private' THEN '1_LP'
         WHEN '2' THEN '2_SP'
         WHEN '3' THEN '3_CO'
         WHEN '4' THEN '4_LC'
         WHEN '6' THEN '6_FP'
         WHEN '7' THEN '7_CL'
         WHEN '8' THEN '8_FC'
         WHEN '9' THEN '9_CS'
         WHEN '9_society_club' THEN '9_OT'
         WHEN 'E' THEN 'E_CP'
         WHEN 'H' THEN 'H_FO'
         WHEN 'H_sibling' THEN 'H_FS' END AS keeper_code
  FROM rating_message WHERE message_kind = 'request'
)
SELECT message_id, owner_code,
       CASE owner_code
         WHEN '1_PR' THEN 'Proposer'
         WHEN '4_LP' THEN 'Leased - private'
         WHEN '1_LP' THEN 'Leased - private'
         WHEN '2_SP' THEN 'Spouse'
         WHEN '3_CO' THEN 'Company'
         WHEN '4_LC' THEN 'Leased - company'
         WHEN '6_FP' THEN 'Parent'
         WHEN '7_CL' THEN 'Common Law Partner'
         WHEN '8_FC' THEN 'Son/Daughter'
         WHEN '9_CS' THEN 'Society / Club'
         WHEN '9_OT' THEN 'Other'
         WHEN 'E_CP' THEN 'Civil Partner'
         WHEN 'H_FS' THEN 'Brother / Sister'
         WHEN 'H_FO' THEN 'Other Family Member' END AS owner_description,
       keeper_code,
       CASE keeper_code
         WHEN '1_PR' THEN 'Proposer'
         WHEN '4_LP' THEN 'Leased - private'
         WHEN '1_LP' THEN 'Leased - private'
         WHEN '2_SP' THEN 'Spouse'
         WHEN '3_CO' THEN 'Company'
         WHEN '4_LC' THEN 'Leased - company'
         WHEN '6_FP' THEN 'Parent'
         WHEN '7_CL' THEN 'Common Law Partner'
         WHEN '8_FC' THEN 'Son/Daughter'
         WHEN '9_CS' THEN 'Society / Club'
         WHEN '9_OT' THEN 'Other'
         WHEN 'E_CP' THEN 'Civil Partner'
         WHEN 'H_FS' THEN 'Brother / Sister'
         WHEN 'H_FO' THEN 'Other Family Member' END AS keeper_description
FROM codes

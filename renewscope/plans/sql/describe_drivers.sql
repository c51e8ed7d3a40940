-- Title, marital status, relationship and licence of every declared driver in words.
SELECT message_id, e.driver_no,
       CASE e.title
         WHEN '003' THEN 'Mr'
         WHEN '004' THEN 'MRS'
         WHEN '005' THEN 'Ms'
         WHEN '002' THEN 'Miss'
         WHEN '3_dr' THEN 'Dr -Male'
         WHEN '5_dr_female' THEN 'Dr- Female' END AS title_description,
       CASE e.marital_status
         WHEN 'D' THEN 'Divorced'
         WHEN 'M' THEN 'Married'
         WHEN 'C' THEN 'Common Law'
         WHEN 'A' THEN 'Seperated'
         WHEN 'B' THEN 'Civil Partnered'
         WHEN 'S' THEN 'Single'
         WHEN 'W' THEN 'Widowed'
         WHEN 'P' THEN 'Partner' END AS marital_description,
       CASE e.relationship
         WHEN 'P' THEN 'Proposer'
         WHEN 'S' THEN 'Spouse'
         WHEN 'J' THEN 'Civil Partner'
         WHEN 'W' THEN 'Common law Partner'
         WHEN 'M' THEN 'Parent'
         WHEN 'O' THEN 'Son/Daughter'
         WHEN 'A' THEN 'Brother / Sister'
         WHEN 'F' THEN 'Other family member'
         WHEN 'C' THEN 'Business partner'
         WHEN 'E' THEN 'Employee'
         WHEN 'B' THEN 'Employer'
         WHEN 'U' THEN 'Other / No Relation' END AS relationship_description,
       CASE e.licence_type
         WHEN 'F_FM' THEN 'Full UK - Manual'
         WHEN 'F_uk_manual' THEN 'Full UK - Manual'
         WHEN 'F_FA' THEN 'Full UK - Auto'
         WHEN 'F_uk_auto' THEN 'Full UK - Auto'
         WHEN 'F_FI' THEN 'Full UK - IAM'
         WHEN 'F_uk_iam' THEN 'Full UK - IAM'
         WHEN 'F_FP' THEN 'Full UK - Pass Plus'
         WHEN 'F_uk_pass_plus' THEN 'Full UK - Pass Plus'
         WHEN 'E_FE' THEN 'Full EU'
         WHEN 'F_full_eu' THEN 'Full EU'
         WHEN 'H_FN' THEN 'Full European (non EU)'
         WHEN 'H_full_non_eu' THEN 'Full European (non EU)'
         WHEN 'N_FW' THEN 'Full International'
         WHEN 'N_full_international' THEN 'Full International'
         WHEN 'P_PU' THEN 'Provisional UK'
         WHEN 'P_provisional_uk' THEN 'Provisional UK'
         WHEN 'O_PE' THEN 'Provisional EU'
         WHEN 'O_provisional_eu' THEN 'Provisional EU'
         WHEN 'U_PN' THEN 'Provisional European (non EU)'
         WHEN 'U_provisional_noneu' THEN 'Provisional European (non EU)'
         WHEN '0_PW' THEN 'Provisional International'
         WHEN '0_provisional_inter' THEN 'Provisional International' END AS licence_description
FROM (SELECT message_id, unnest(drivers) AS e FROM rating_message WHERE message_kind = 'request')

-- Two-valued text columns encoded as 1 for yes, 0 for no, else null.
SELECT account_id, CAST(CASE lower(regexp_replace("gender", '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS INTEGER) AS "gender", CAST(CASE lower(regexp_replace("Partner", '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS INTEGER) AS "Partner", CAST(CASE lower(regexp_replace("Dependents", '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS INTEGER) AS "Dependents", CAST(CASE lower(regexp_replace("PhoneService", '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS INTEGER) AS "PhoneService", CAST(CASE lower(regexp_replace("PaperlessBilling", '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS INTEGER) AS "PaperlessBilling" FROM telco_customers

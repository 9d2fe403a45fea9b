-- Raw label and its 0/1 flag per customer row.
SELECT account_id, Churn AS churn, CAST(CASE WHEN lower(regexp_replace(Churn, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) IN ('yes', 'true', '1') THEN 1 ELSE 0 END AS INTEGER) AS churn_flag FROM telco_customers

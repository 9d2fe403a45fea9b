-- Churn rate by contract and internet service.
SELECT Contract AS contract, InternetService AS internet_service, CAST(count(*) AS BIGINT) AS customers, CAST(sum(CASE WHEN lower(regexp_replace(Churn, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) IN ('yes', 'true', '1') THEN 1 ELSE 0 END) AS BIGINT) AS churners, sum(CASE WHEN lower(regexp_replace(Churn, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) IN ('yes', 'true', '1') THEN 1 ELSE 0 END) / count(*) AS churn_rate FROM telco_customers GROUP BY 1, 2

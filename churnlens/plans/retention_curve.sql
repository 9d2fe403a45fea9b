-- Kaplan-Meier estimate of staying by contract and month of tenure.
WITH accounts AS (
    SELECT account_id, max(tenure) AS tenure, min(nullif(lower(regexp_replace(Contract, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')), '')) AS contract,
           max(CASE WHEN lower(regexp_replace(Churn, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) IN ('yes', 'true', '1') THEN 1 ELSE 0 END) AS gone
    FROM telco_customers GROUP BY account_id),
months AS (SELECT contract, tenure, count(*) AS accounts, sum(gone) AS churned FROM accounts WHERE tenure IS NOT NULL GROUP BY ALL),
risks AS (
    SELECT contract, tenure, sum(accounts) OVER (PARTITION BY contract ORDER BY tenure DESC) AS at_risk, churned FROM months)
SELECT contract, tenure, CAST(at_risk AS BIGINT) AS at_risk, CAST(churned AS BIGINT) AS churned,
       product(1 - churned / at_risk) OVER (PARTITION BY contract ORDER BY tenure) AS retention
FROM risks

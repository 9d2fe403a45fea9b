-- Contract coded by its rank among the sorted distinct contract values.
WITH v AS (SELECT Contract, CAST(row_number() OVER (ORDER BY Contract) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT Contract FROM telco_customers WHERE Contract IS NOT NULL))
SELECT t.account_id, t.Contract AS contract, coalesce(v.code, -1) AS contract_type FROM telco_customers t LEFT JOIN v ON t.Contract = v.Contract

-- Share of each non-null label value.
SELECT Churn AS value, CAST(count(*) AS BIGINT) AS rows, count(*) / sum(count(*)) OVER () AS share FROM telco_customers WHERE Churn IS NOT NULL GROUP BY Churn

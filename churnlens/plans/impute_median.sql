-- Numeric gaps of the customer export filled with exact medians.
WITH m AS (SELECT quantile_cont("SeniorCitizen", 0.5) AS "SeniorCitizen", quantile_cont("tenure", 0.5) AS "tenure", quantile_cont("MonthlyCharges", 0.5) AS "MonthlyCharges", quantile_cont("treatment", 0.5) AS "treatment" FROM telco_customers)
SELECT t.account_id, t.customerID, CAST(coalesce(CAST(t."SeniorCitizen" AS DOUBLE), m."SeniorCitizen") AS DOUBLE) AS "SeniorCitizen", CAST(coalesce(CAST(t."tenure" AS DOUBLE), m."tenure") AS DOUBLE) AS "tenure", CAST(coalesce(CAST(t."MonthlyCharges" AS DOUBLE), m."MonthlyCharges") AS DOUBLE) AS "MonthlyCharges", CAST(coalesce(CAST(t."treatment" AS DOUBLE), m."treatment") AS DOUBLE) AS "treatment"
FROM telco_customers t, m

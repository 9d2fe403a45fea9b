-- Text gaps of the customer export filled with the most frequent value, ties to the smallest.
WITH m0 AS (SELECT v FROM (SELECT "gender" AS v, count(*) AS n FROM telco_customers WHERE "gender" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1),
m1 AS (SELECT v FROM (SELECT "Partner" AS v, count(*) AS n FROM telco_customers WHERE "Partner" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1),
m2 AS (SELECT v FROM (SELECT "Dependents" AS v, count(*) AS n FROM telco_customers WHERE "Dependents" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1),
m3 AS (SELECT v FROM (SELECT "PhoneService" AS v, count(*) AS n FROM telco_customers WHERE "PhoneService" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1),
m4 AS (SELECT v FROM (SELECT "MultipleLines" AS v, count(*) AS n FROM telco_customers WHERE "MultipleLines" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1),
m5 AS (SELECT v FROM (SELECT "InternetService" AS v, count(*) AS n FROM telco_customers WHERE "InternetService" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1),
m6 AS (SELECT v FROM (SELECT "OnlineSecurity" AS v, count(*) AS n FROM telco_customers WHERE "OnlineSecurity" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1),
m7 AS (SELECT v FROM (SELECT "OnlineBackup" AS v, count(*) AS n FROM telco_customers WHERE "OnlineBackup" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1),
m8 AS (SELECT v FROM (SELECT "DeviceProtection" AS v, count(*) AS n FROM telco_customers WHERE "DeviceProtection" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1),
m9 AS (SELECT v FROM (SELECT "TechSupport" AS v, count(*) AS n FROM telco_customers WHERE "TechSupport" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1),
m10 AS (SELECT v FROM (SELECT "StreamingTV" AS v, count(*) AS n FROM telco_customers WHERE "StreamingTV" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1),
m11 AS (SELECT v FROM (SELECT "StreamingMovies" AS v, count(*) AS n FROM telco_customers WHERE "StreamingMovies" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1),
m12 AS (SELECT v FROM (SELECT "Contract" AS v, count(*) AS n FROM telco_customers WHERE "Contract" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1),
m13 AS (SELECT v FROM (SELECT "PaperlessBilling" AS v, count(*) AS n FROM telco_customers WHERE "PaperlessBilling" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1),
m14 AS (SELECT v FROM (SELECT "PaymentMethod" AS v, count(*) AS n FROM telco_customers WHERE "PaymentMethod" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1),
m15 AS (SELECT v FROM (SELECT "TotalCharges" AS v, count(*) AS n FROM telco_customers WHERE "TotalCharges" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1),
m16 AS (SELECT v FROM (SELECT "Churn" AS v, count(*) AS n FROM telco_customers WHERE "Churn" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1),
m17 AS (SELECT v FROM (SELECT "Churn_Reason" AS v, count(*) AS n FROM telco_customers WHERE "Churn_Reason" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)
SELECT t."customerID",
  coalesce(t."gender", (SELECT v FROM m0)) AS "gender",
  t."SeniorCitizen",
  coalesce(t."Partner", (SELECT v FROM m1)) AS "Partner",
  coalesce(t."Dependents", (SELECT v FROM m2)) AS "Dependents",
  t."tenure",
  coalesce(t."PhoneService", (SELECT v FROM m3)) AS "PhoneService",
  coalesce(t."MultipleLines", (SELECT v FROM m4)) AS "MultipleLines",
  coalesce(t."InternetService", (SELECT v FROM m5)) AS "InternetService",
  coalesce(t."OnlineSecurity", (SELECT v FROM m6)) AS "OnlineSecurity",
  coalesce(t."OnlineBackup", (SELECT v FROM m7)) AS "OnlineBackup",
  coalesce(t."DeviceProtection", (SELECT v FROM m8)) AS "DeviceProtection",
  coalesce(t."TechSupport", (SELECT v FROM m9)) AS "TechSupport",
  coalesce(t."StreamingTV", (SELECT v FROM m10)) AS "StreamingTV",
  coalesce(t."StreamingMovies", (SELECT v FROM m11)) AS "StreamingMovies",
  coalesce(t."Contract", (SELECT v FROM m12)) AS "Contract",
  coalesce(t."PaperlessBilling", (SELECT v FROM m13)) AS "PaperlessBilling",
  coalesce(t."PaymentMethod", (SELECT v FROM m14)) AS "PaymentMethod",
  t."MonthlyCharges",
  coalesce(t."TotalCharges", (SELECT v FROM m15)) AS "TotalCharges",
  coalesce(t."Churn", (SELECT v FROM m16)) AS "Churn",
  coalesce(t."Churn_Reason", (SELECT v FROM m17)) AS "Churn_Reason",
  t."account_id",
  t."treatment"
FROM telco_customers t

-- The churn feature matrix of the customer export, label last.
WITH p AS (SELECT "customerID" AS "customerid", "gender" AS "gender", "SeniorCitizen" AS "seniorcitizen", "Partner" AS "partner", "Dependents" AS "dependents", CAST(tenure AS DOUBLE) AS tenure, "PhoneService" AS "phoneservice", "MultipleLines" AS "multiplelines", "InternetService" AS "internetservice", "OnlineSecurity" AS "onlinesecurity", "OnlineBackup" AS "onlinebackup", "DeviceProtection" AS "deviceprotection", "TechSupport" AS "techsupport", "StreamingTV" AS "streamingtv", "StreamingMovies" AS "streamingmovies", "Contract" AS "contract", "PaperlessBilling" AS "paperlessbilling", "PaymentMethod" AS "paymentmethod", CAST(MonthlyCharges AS DOUBLE) AS monthlycharges, CASE WHEN regexp_full_match(regexp_replace(TotalCharges, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(TotalCharges, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS totalcharges, "Churn" AS "churn", "Churn_Reason" AS "churn_reason", "account_id" AS "account_id", "treatment" AS "treatment" FROM telco_customers),
m AS (SELECT quantile_cont(tenure, 0.5) AS t, quantile_cont(monthlycharges, 0.5) AS mc, quantile_cont(totalcharges, 0.5) AS tc FROM p),
v AS (SELECT contract, CAST(row_number() OVER (ORDER BY contract) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT contract FROM p WHERE contract IS NOT NULL))
SELECT coalesce(p."customerid", '0') AS "customerid",
  CAST(coalesce(CASE lower(regexp_replace(p."gender", '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END, 0) AS INTEGER) AS "gender",
  coalesce(p."seniorcitizen", 0) AS "seniorcitizen",
  CAST(coalesce(CASE lower(regexp_replace(p."partner", '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END, 0) AS INTEGER) AS "partner",
  CAST(coalesce(CASE lower(regexp_replace(p."dependents", '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END, 0) AS INTEGER) AS "dependents",
  coalesce(p.tenure, m.t) AS tenure,
  CAST(coalesce(CASE lower(regexp_replace(p."phoneservice", '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END, 0) AS INTEGER) AS "phoneservice",
  coalesce(p."multiplelines", '0') AS "multiplelines",
  coalesce(p."internetservice", '0') AS "internetservice",
  coalesce(p."onlinesecurity", '0') AS "onlinesecurity",
  coalesce(p."onlinebackup", '0') AS "onlinebackup",
  coalesce(p."deviceprotection", '0') AS "deviceprotection",
  coalesce(p."techsupport", '0') AS "techsupport",
  coalesce(p."streamingtv", '0') AS "streamingtv",
  coalesce(p."streamingmovies", '0') AS "streamingmovies",
  coalesce(p."contract", '0') AS "contract",
  CAST(coalesce(CASE lower(regexp_replace(p."paperlessbilling", '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END, 0) AS INTEGER) AS "paperlessbilling",
  coalesce(p."paymentmethod", '0') AS "paymentmethod",
  coalesce(p.monthlycharges, m.mc) AS monthlycharges,
  coalesce(p.totalcharges, m.tc) AS totalcharges,
  coalesce(p."account_id", 0) AS "account_id",
  coalesce(p."treatment", 0) AS "treatment",
  CASE WHEN coalesce(p.tenure, m.t) > 0 THEN coalesce(p.totalcharges, m.tc) / coalesce(p.tenure, m.t) ELSE coalesce(p.monthlycharges, m.mc) END AS avg_monthly_value,
  coalesce(v.code, -1) AS contract_type, CAST(CASE WHEN lower(regexp_replace(p.churn, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) IN ('yes', 'true', '1') THEN 1 ELSE 0 END AS INTEGER) AS churn_flag
FROM p CROSS JOIN m LEFT JOIN v ON p.contract = v.contract

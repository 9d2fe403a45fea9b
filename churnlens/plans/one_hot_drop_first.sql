-- One-hot vocabulary of the text columns; the smallest level of each is dropped.
WITH l AS (SELECT 'gender' AS col, "gender" AS level FROM telco_customers
UNION ALL SELECT 'Partner' AS col, "Partner" AS level FROM telco_customers
UNION ALL SELECT 'Dependents' AS col, "Dependents" AS level FROM telco_customers
UNION ALL SELECT 'PhoneService' AS col, "PhoneService" AS level FROM telco_customers
UNION ALL SELECT 'MultipleLines' AS col, "MultipleLines" AS level FROM telco_customers
UNION ALL SELECT 'InternetService' AS col, "InternetService" AS level FROM telco_customers
UNION ALL SELECT 'OnlineSecurity' AS col, "OnlineSecurity" AS level FROM telco_customers
UNION ALL SELECT 'OnlineBackup' AS col, "OnlineBackup" AS level FROM telco_customers
UNION ALL SELECT 'DeviceProtection' AS col, "DeviceProtection" AS level FROM telco_customers
UNION ALL SELECT 'TechSupport' AS col, "TechSupport" AS level FROM telco_customers
UNION ALL SELECT 'StreamingTV' AS col, "StreamingTV" AS level FROM telco_customers
UNION ALL SELECT 'StreamingMovies' AS col, "StreamingMovies" AS level FROM telco_customers
UNION ALL SELECT 'Contract' AS col, "Contract" AS level FROM telco_customers
UNION ALL SELECT 'PaperlessBilling' AS col, "PaperlessBilling" AS level FROM telco_customers
UNION ALL SELECT 'PaymentMethod' AS col, "PaymentMethod" AS level FROM telco_customers
UNION ALL SELECT 'TotalCharges' AS col, "TotalCharges" AS level FROM telco_customers
UNION ALL SELECT 'Churn' AS col, "Churn" AS level FROM telco_customers
UNION ALL SELECT 'Churn_Reason' AS col, "Churn_Reason" AS level FROM telco_customers),
c AS (SELECT col, level, count(*) AS rows FROM l WHERE level IS NOT NULL GROUP BY 1, 2)
SELECT col AS "column", level, col || '_' || level AS indicator, level <> min(level) OVER (PARTITION BY col) AS kept, CAST(rows AS BIGINT) AS rows FROM c

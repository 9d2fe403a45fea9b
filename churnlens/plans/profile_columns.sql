-- Per column of the export: position, type, row count and missing count.
SELECT 'customerID' AS "column", 1 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("customerID") AS BIGINT) AS missing FROM telco_customers
UNION ALL SELECT 'gender' AS "column", 2 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("gender") AS BIGINT) AS missing FROM telco_customers
UNION ALL SELECT 'SeniorCitizen' AS "column", 3 AS position, 'int' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("SeniorCitizen") AS BIGINT) AS missing FROM telco_customers
UNION ALL SELECT 'Partner' AS "column", 4 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("Partner") AS BIGINT) AS missing FROM telco_customers
UNION ALL SELECT 'Dependents' AS "column", 5 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("Dependents") AS BIGINT) AS missing FROM telco_customers
UNION ALL SELECT 'tenure' AS "column", 6 AS position, 'int' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("tenure") AS BIGINT) AS missing FROM telco_customers
UNION ALL SELECT 'PhoneService' AS "column", 7 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("PhoneService") AS BIGINT) AS missing FROM telco_customers
UNION ALL SELECT 'MultipleLines' AS "column", 8 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("MultipleLines") AS BIGINT) AS missing FROM telco_customers
UNION ALL SELECT 'InternetService' AS "column", 9 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("InternetService") AS BIGINT) AS missing FROM telco_customers
UNION ALL SELECT 'OnlineSecurity' AS "column", 10 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("OnlineSecurity") AS BIGINT) AS missing FROM telco_customers
UNION ALL SELECT 'OnlineBackup' AS "column", 11 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("OnlineBackup") AS BIGINT) AS missing FROM telco_customers
UNION ALL SELECT 'DeviceProtection' AS "column", 12 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("DeviceProtection") AS BIGINT) AS missing FROM telco_customers
UNION ALL SELECT 'TechSupport' AS "column", 13 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("TechSupport") AS BIGINT) AS missing FROM telco_customers
UNION ALL SELECT 'StreamingTV' AS "column", 14 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("StreamingTV") AS BIGINT) AS missing FROM telco_customers
UNION ALL SELECT 'StreamingMovies' AS "column", 15 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("StreamingMovies") AS BIGINT) AS missing FROM telco_customers
UNION ALL SELECT 'Contract' AS "column", 16 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("Contract") AS BIGINT) AS missing FROM telco_customers
UNION ALL SELECT 'PaperlessBilling' AS "column", 17 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("PaperlessBilling") AS BIGINT) AS missing FROM telco_customers
UNION ALL SELECT 'PaymentMethod' AS "column", 18 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("PaymentMethod") AS BIGINT) AS missing FROM telco_customers
UNION ALL SELECT 'MonthlyCharges' AS "column", 19 AS position, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("MonthlyCharges") AS BIGINT) AS missing FROM telco_customers
UNION ALL SELECT 'TotalCharges' AS "column", 20 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("TotalCharges") AS BIGINT) AS missing FROM telco_customers
UNION ALL SELECT 'Churn' AS "column", 21 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("Churn") AS BIGINT) AS missing FROM telco_customers
UNION ALL SELECT 'Churn_Reason' AS "column", 22 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("Churn_Reason") AS BIGINT) AS missing FROM telco_customers
UNION ALL SELECT 'account_id' AS "column", 23 AS position, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("account_id") AS BIGINT) AS missing FROM telco_customers
UNION ALL SELECT 'treatment' AS "column", 24 AS position, 'int' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("treatment") AS BIGINT) AS missing FROM telco_customers

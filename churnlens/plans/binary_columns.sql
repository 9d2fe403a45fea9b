-- Columns with exactly two distinct non-null values, the label excepted.
SELECT "column", low, high FROM (
SELECT 'customerID' AS "column", min("customerID") AS low, max("customerID") AS high, count(DISTINCT "customerID") AS d FROM telco_customers
UNION ALL SELECT 'gender' AS "column", min("gender") AS low, max("gender") AS high, count(DISTINCT "gender") AS d FROM telco_customers
UNION ALL SELECT 'SeniorCitizen' AS "column", CAST(min("SeniorCitizen") AS VARCHAR) AS low, CAST(max("SeniorCitizen") AS VARCHAR) AS high, count(DISTINCT "SeniorCitizen") AS d FROM telco_customers
UNION ALL SELECT 'Partner' AS "column", min("Partner") AS low, max("Partner") AS high, count(DISTINCT "Partner") AS d FROM telco_customers
UNION ALL SELECT 'Dependents' AS "column", min("Dependents") AS low, max("Dependents") AS high, count(DISTINCT "Dependents") AS d FROM telco_customers
UNION ALL SELECT 'tenure' AS "column", CAST(min("tenure") AS VARCHAR) AS low, CAST(max("tenure") AS VARCHAR) AS high, count(DISTINCT "tenure") AS d FROM telco_customers
UNION ALL SELECT 'PhoneService' AS "column", min("PhoneService") AS low, max("PhoneService") AS high, count(DISTINCT "PhoneService") AS d FROM telco_customers
UNION ALL SELECT 'MultipleLines' AS "column", min("MultipleLines") AS low, max("MultipleLines") AS high, count(DISTINCT "MultipleLines") AS d FROM telco_customers
UNION ALL SELECT 'InternetService' AS "column", min("InternetService") AS low, max("InternetService") AS high, count(DISTINCT "InternetService") AS d FROM telco_customers
UNION ALL SELECT 'OnlineSecurity' AS "column", min("OnlineSecurity") AS low, max("OnlineSecurity") AS high, count(DISTINCT "OnlineSecurity") AS d FROM telco_customers
UNION ALL SELECT 'OnlineBackup' AS "column", min("OnlineBackup") AS low, max("OnlineBackup") AS high, count(DISTINCT "OnlineBackup") AS d FROM telco_customers
UNION ALL SELECT 'DeviceProtection' AS "column", min("DeviceProtection") AS low, max("DeviceProtection") AS high, count(DISTINCT "DeviceProtection") AS d FROM telco_customers
UNION ALL SELECT 'TechSupport' AS "column", min("TechSupport") AS low, max("TechSupport") AS high, count(DISTINCT "TechSupport") AS d FROM telco_customers
UNION ALL SELECT 'StreamingTV' AS "column", min("StreamingTV") AS low, max("StreamingTV") AS high, count(DISTINCT "StreamingTV") AS d FROM telco_customers
UNION ALL SELECT 'StreamingMovies' AS "column", min("StreamingMovies") AS low, max("StreamingMovies") AS high, count(DISTINCT "StreamingMovies") AS d FROM telco_customers
UNION ALL SELECT 'Contract' AS "column", min("Contract") AS low, max("Contract") AS high, count(DISTINCT "Contract") AS d FROM telco_customers
UNION ALL SELECT 'PaperlessBilling' AS "column", min("PaperlessBilling") AS low, max("PaperlessBilling") AS high, count(DISTINCT "PaperlessBilling") AS d FROM telco_customers
UNION ALL SELECT 'PaymentMethod' AS "column", min("PaymentMethod") AS low, max("PaymentMethod") AS high, count(DISTINCT "PaymentMethod") AS d FROM telco_customers
UNION ALL SELECT 'MonthlyCharges' AS "column", CAST(min("MonthlyCharges") AS VARCHAR) AS low, CAST(max("MonthlyCharges") AS VARCHAR) AS high, count(DISTINCT "MonthlyCharges") AS d FROM telco_customers
UNION ALL SELECT 'TotalCharges' AS "column", min("TotalCharges") AS low, max("TotalCharges") AS high, count(DISTINCT "TotalCharges") AS d FROM telco_customers
UNION ALL SELECT 'Churn_Reason' AS "column", min("Churn_Reason") AS low, max("Churn_Reason") AS high, count(DISTINCT "Churn_Reason") AS d FROM telco_customers
UNION ALL SELECT 'account_id' AS "column", CAST(min("account_id") AS VARCHAR) AS low, CAST(max("account_id") AS VARCHAR) AS high, count(DISTINCT "account_id") AS d FROM telco_customers
UNION ALL SELECT 'treatment' AS "column", CAST(min("treatment") AS VARCHAR) AS low, CAST(max("treatment") AS VARCHAR) AS high, count(DISTINCT "treatment") AS d FROM telco_customers
) WHERE d = 2

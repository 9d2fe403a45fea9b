-- Name-normalised export without churn columns, the 0/1 label last.
SELECT "customerID" AS "customerid", "gender" AS "gender", "SeniorCitizen" AS "seniorcitizen", "Partner" AS "partner", "Dependents" AS "dependents", "tenure" AS "tenure", "PhoneService" AS "phoneservice", "MultipleLines" AS "multiplelines", "InternetService" AS "internetservice", "OnlineSecurity" AS "onlinesecurity", "OnlineBackup" AS "onlinebackup", "DeviceProtection" AS "deviceprotection", "TechSupport" AS "techsupport", "StreamingTV" AS "streamingtv", "StreamingMovies" AS "streamingmovies", "Contract" AS "contract", "PaperlessBilling" AS "paperlessbilling", "PaymentMethod" AS "paymentmethod", "MonthlyCharges" AS "monthlycharges", "TotalCharges" AS "totalcharges", "account_id" AS "account_id", "treatment" AS "treatment", CAST(CASE WHEN lower(regexp_replace(Churn, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) IN ('yes', 'true', '1') THEN 1 ELSE 0 END AS INTEGER) AS churn_flag FROM telco_customers

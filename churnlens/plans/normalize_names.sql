-- The customer export with trimmed, underscored, lower-case column names.
SELECT "customerID" AS "customerid", "gender" AS "gender", "SeniorCitizen" AS "seniorcitizen", "Partner" AS "partner", "Dependents" AS "dependents", "tenure" AS "tenure", "PhoneService" AS "phoneservice", "MultipleLines" AS "multiplelines", "InternetService" AS "internetservice", "OnlineSecurity" AS "onlinesecurity", "OnlineBackup" AS "onlinebackup", "DeviceProtection" AS "deviceprotection", "TechSupport" AS "techsupport", "StreamingTV" AS "streamingtv", "StreamingMovies" AS "streamingmovies", "Contract" AS "contract", "PaperlessBilling" AS "paperlessbilling", "PaymentMethod" AS "paymentmethod", "MonthlyCharges" AS "monthlycharges", "TotalCharges" AS "totalcharges", "Churn" AS "churn", "Churn_Reason" AS "churn_reason", "account_id" AS "account_id", "treatment" AS "treatment" FROM telco_customers

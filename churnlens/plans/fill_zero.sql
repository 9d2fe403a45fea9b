-- Every gap of the customer export replaced by 0 or '0'.
SELECT coalesce("customerID", '0') AS "customerID",
  coalesce("gender", '0') AS "gender",
  coalesce("SeniorCitizen", 0) AS "SeniorCitizen",
  coalesce("Partner", '0') AS "Partner",
  coalesce("Dependents", '0') AS "Dependents",
  coalesce("tenure", 0) AS "tenure",
  coalesce("PhoneService", '0') AS "PhoneService",
  coalesce("MultipleLines", '0') AS "MultipleLines",
  coalesce("InternetService", '0') AS "InternetService",
  coalesce("OnlineSecurity", '0') AS "OnlineSecurity",
  coalesce("OnlineBackup", '0') AS "OnlineBackup",
  coalesce("DeviceProtection", '0') AS "DeviceProtection",
  coalesce("TechSupport", '0') AS "TechSupport",
  coalesce("StreamingTV", '0') AS "StreamingTV",
  coalesce("StreamingMovies", '0') AS "StreamingMovies",
  coalesce("Contract", '0') AS "Contract",
  coalesce("PaperlessBilling", '0') AS "PaperlessBilling",
  coalesce("PaymentMethod", '0') AS "PaymentMethod",
  coalesce("MonthlyCharges", 0) AS "MonthlyCharges",
  coalesce("TotalCharges", '0') AS "TotalCharges",
  coalesce("Churn", '0') AS "Churn",
  coalesce("Churn_Reason", '0') AS "Churn_Reason",
  coalesce("account_id", 0) AS "account_id",
  coalesce("treatment", 0) AS "treatment"
FROM telco_customers

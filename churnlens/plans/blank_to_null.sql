-- Empty and white-space-only text of the customer export as null.
SELECT CASE WHEN regexp_matches("customerID", '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE "customerID" END AS "customerID",
  CASE WHEN regexp_matches("gender", '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE "gender" END AS "gender",
  "SeniorCitizen",
  CASE WHEN regexp_matches("Partner", '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE "Partner" END AS "Partner",
  CASE WHEN regexp_matches("Dependents", '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE "Dependents" END AS "Dependents",
  "tenure",
  CASE WHEN regexp_matches("PhoneService", '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE "PhoneService" END AS "PhoneService",
  CASE WHEN regexp_matches("MultipleLines", '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE "MultipleLines" END AS "MultipleLines",
  CASE WHEN regexp_matches("InternetService", '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE "InternetService" END AS "InternetService",
  CASE WHEN regexp_matches("OnlineSecurity", '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE "OnlineSecurity" END AS "OnlineSecurity",
  CASE WHEN regexp_matches("OnlineBackup", '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE "OnlineBackup" END AS "OnlineBackup",
  CASE WHEN regexp_matches("DeviceProtection", '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE "DeviceProtection" END AS "DeviceProtection",
  CASE WHEN regexp_matches("TechSupport", '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE "TechSupport" END AS "TechSupport",
  CASE WHEN regexp_matches("StreamingTV", '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE "StreamingTV" END AS "StreamingTV",
  CASE WHEN regexp_matches("StreamingMovies", '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE "StreamingMovies" END AS "StreamingMovies",
  CASE WHEN regexp_matches("Contract", '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE "Contract" END AS "Contract",
  CASE WHEN regexp_matches("PaperlessBilling", '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE "PaperlessBilling" END AS "PaperlessBilling",
  CASE WHEN regexp_matches("PaymentMethod", '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE "PaymentMethod" END AS "PaymentMethod",
  "MonthlyCharges",
  CASE WHEN regexp_matches("TotalCharges", '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE "TotalCharges" END AS "TotalCharges",
  CASE WHEN regexp_matches("Churn", '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE "Churn" END AS "Churn",
  CASE WHEN regexp_matches("Churn_Reason", '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE "Churn_Reason" END AS "Churn_Reason",
  "account_id",
  "treatment"
FROM telco_customers

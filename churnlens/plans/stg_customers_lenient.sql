-- Lenient eight-column staging: unreadable numbers become null.
SELECT customerID AS customer_id, tenure,
  CAST(MonthlyCharges AS DOUBLE) AS monthly_charges,
  CASE WHEN regexp_full_match(regexp_replace(TotalCharges, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'),
    '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(TotalCharges, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS total_charges,
  CASE WHEN Churn IN ('Yes', '1', 'true', 'TRUE') THEN 1 ELSE 0 END AS churn_flag,
  Contract AS contract_type, PaymentMethod AS payment_method, InternetService AS internet_service
FROM telco_customers

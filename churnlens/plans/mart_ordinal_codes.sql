-- Ordinal contract and internet codes over the lenient staging model.
SELECT customerID AS customer_id, tenure, CAST(MonthlyCharges AS DOUBLE) AS monthly_charges,
  CASE WHEN regexp_full_match(regexp_replace(TotalCharges, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'),
    '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(TotalCharges, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS total_charges,
  CASE WHEN Churn IN ('Yes', '1', 'true', 'TRUE') THEN 1 ELSE 0 END AS churn_flag,
  CASE WHEN Contract ILIKE '%two year%' THEN 2 WHEN Contract ILIKE '%one year%' THEN 1 ELSE 0 END AS contract_type_code,
  CASE WHEN InternetService ILIKE '%fiber%' THEN 2 WHEN InternetService ILIKE '%dsl%' THEN 1 ELSE 0 END AS internet_service_code
FROM telco_customers

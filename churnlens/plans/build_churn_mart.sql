-- Churn mart over the strict staging model: spend per month and 0/1 service flags.
WITH stg AS (
WITH b AS (
  SELECT *, CASE WHEN regexp_matches(TotalCharges, '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE TotalCharges END AS tc,
    CASE WHEN regexp_matches(Churn, '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE Churn END AS ch
  FROM telco_customers),
k AS (
  SELECT * FROM b WHERE tc IS NULL
    OR regexp_full_match(regexp_replace(tc, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
SELECT customerID AS customer_id, CASE ch WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS churn, tenure AS tenure_months,
  CAST(MonthlyCharges AS DECIMAL(18,3)) AS monthly_charges,
  CAST(regexp_replace(tc, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,3)) AS total_charges,
  CASE WHEN regexp_matches(Contract, '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE Contract END AS contract, CASE WHEN regexp_matches(PaperlessBilling, '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE PaperlessBilling END AS paperless_billing,
  CASE WHEN regexp_matches(PaymentMethod, '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE PaymentMethod END AS payment_method, CASE WHEN regexp_matches(InternetService, '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE InternetService END AS internet_service,
  CASE WHEN regexp_matches(OnlineSecurity, '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE OnlineSecurity END AS online_security, CASE WHEN regexp_matches(OnlineBackup, '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE OnlineBackup END AS online_backup,
  CASE WHEN regexp_matches(DeviceProtection, '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE DeviceProtection END AS device_protection, CASE WHEN regexp_matches(TechSupport, '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE TechSupport END AS tech_support,
  CASE WHEN regexp_matches(StreamingTV, '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE StreamingTV END AS streaming_tv, CASE WHEN regexp_matches(StreamingMovies, '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE StreamingMovies END AS streaming_movies,
  CASE WHEN regexp_matches(PhoneService, '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE PhoneService END AS phone_service, CASE WHEN regexp_matches(MultipleLines, '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE MultipleLines END AS multiple_lines,
  CASE WHEN regexp_matches(gender, '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE gender END AS gender, SeniorCitizen, CASE WHEN regexp_matches(Partner, '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE Partner END AS Partner, CASE WHEN regexp_matches(Dependents, '^[\s\x0B\x{85}\p{Z}]*$') THEN NULL ELSE Dependents END AS Dependents
FROM k
)
SELECT customer_id, churn, tenure_months, monthly_charges, total_charges,
  CAST(CASE WHEN tenure_months > 0 THEN round(total_charges / tenure_months, 6) END AS DECIMAL(18,6)) AS avg_monthly_spend,
  CAST(coalesce(contract IN ('One year', 'Two year'), false) AS INTEGER) AS is_long_contract,
  CAST(coalesce(lower(payment_method) LIKE '%electronic check%', false) AS INTEGER) AS is_electronic_check,
  CAST(coalesce(paperless_billing = 'Yes', false) AS INTEGER) AS is_paperless_billing,
  CAST(coalesce(internet_service = 'Fiber optic', false) AS INTEGER) AS has_fiber_internet,
  CAST(coalesce(online_security = 'Yes', false) AS INTEGER) AS has_online_security,
  CAST(coalesce(tech_support = 'Yes', false) AS INTEGER) AS has_tech_support,
  CAST(coalesce(streaming_tv = 'Yes', false) AS INTEGER) AS has_streaming_tv,
  CAST(coalesce(streaming_movies = 'Yes', false) AS INTEGER) AS has_streaming_movies
FROM stg

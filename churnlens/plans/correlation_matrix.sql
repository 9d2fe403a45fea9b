-- Pearson correlation of every ordered pair of numeric columns, pairwise-complete rows.
SELECT 'SeniorCitizen' AS a, 'SeniorCitizen' AS b, CASE WHEN count(*) >= 2 AND var_pop("SeniorCitizen") > 0 AND var_pop("SeniorCitizen") > 0 THEN 1.0 END AS r FROM telco_customers WHERE "SeniorCitizen" IS NOT NULL AND "SeniorCitizen" IS NOT NULL
UNION ALL SELECT 'SeniorCitizen' AS a, 'tenure' AS b, CASE WHEN count(*) >= 2 AND var_pop("SeniorCitizen") > 0 AND var_pop("tenure") > 0 THEN corr("SeniorCitizen", "tenure") END AS r FROM telco_customers WHERE "SeniorCitizen" IS NOT NULL AND "tenure" IS NOT NULL
UNION ALL SELECT 'SeniorCitizen' AS a, 'MonthlyCharges' AS b, CASE WHEN count(*) >= 2 AND var_pop("SeniorCitizen") > 0 AND var_pop("MonthlyCharges") > 0 THEN corr("SeniorCitizen", "MonthlyCharges") END AS r FROM telco_customers WHERE "SeniorCitizen" IS NOT NULL AND "MonthlyCharges" IS NOT NULL
UNION ALL SELECT 'SeniorCitizen' AS a, 'account_id' AS b, CASE WHEN count(*) >= 2 AND var_pop("SeniorCitizen") > 0 AND var_pop("account_id") > 0 THEN corr("SeniorCitizen", "account_id") END AS r FROM telco_customers WHERE "SeniorCitizen" IS NOT NULL AND "account_id" IS NOT NULL
UNION ALL SELECT 'SeniorCitizen' AS a, 'treatment' AS b, CASE WHEN count(*) >= 2 AND var_pop("SeniorCitizen") > 0 AND var_pop("treatment") > 0 THEN corr("SeniorCitizen", "treatment") END AS r FROM telco_customers WHERE "SeniorCitizen" IS NOT NULL AND "treatment" IS NOT NULL
UNION ALL SELECT 'tenure' AS a, 'SeniorCitizen' AS b, CASE WHEN count(*) >= 2 AND var_pop("tenure") > 0 AND var_pop("SeniorCitizen") > 0 THEN corr("tenure", "SeniorCitizen") END AS r FROM telco_customers WHERE "tenure" IS NOT NULL AND "SeniorCitizen" IS NOT NULL
UNION ALL SELECT 'tenure' AS a, 'tenure' AS b, CASE WHEN count(*) >= 2 AND var_pop("tenure") > 0 AND var_pop("tenure") > 0 THEN 1.0 END AS r FROM telco_customers WHERE "tenure" IS NOT NULL AND "tenure" IS NOT NULL
UNION ALL SELECT 'tenure' AS a, 'MonthlyCharges' AS b, CASE WHEN count(*) >= 2 AND var_pop("tenure") > 0 AND var_pop("MonthlyCharges") > 0 THEN corr("tenure", "MonthlyCharges") END AS r FROM telco_customers WHERE "tenure" IS NOT NULL AND "MonthlyCharges" IS NOT NULL
UNION ALL SELECT 'tenure' AS a, 'account_id' AS b, CASE WHEN count(*) >= 2 AND var_pop("tenure") > 0 AND var_pop("account_id") > 0 THEN corr("tenure", "account_id") END AS r FROM telco_customers WHERE "tenure" IS NOT NULL AND "account_id" IS NOT NULL
UNION ALL SELECT 'tenure' AS a, 'treatment' AS b, CASE WHEN count(*) >= 2 AND var_pop("tenure") > 0 AND var_pop("treatment") > 0 THEN corr("tenure", "treatment") END AS r FROM telco_customers WHERE "tenure" IS NOT NULL AND "treatment" IS NOT NULL
UNION ALL SELECT 'MonthlyCharges' AS a, 'SeniorCitizen' AS b, CASE WHEN count(*) >= 2 AND var_pop("MonthlyCharges") > 0 AND var_pop("SeniorCitizen") > 0 THEN corr("MonthlyCharges", "SeniorCitizen") END AS r FROM telco_customers WHERE "MonthlyCharges" IS NOT NULL AND "SeniorCitizen" IS NOT NULL
UNION ALL SELECT 'MonthlyCharges' AS a, 'tenure' AS b, CASE WHEN count(*) >= 2 AND var_pop("MonthlyCharges") > 0 AND var_pop("tenure") > 0 THEN corr("MonthlyCharges", "tenure") END AS r FROM telco_customers WHERE "MonthlyCharges" IS NOT NULL AND "tenure" IS NOT NULL
UNION ALL SELECT 'MonthlyCharges' AS a, 'MonthlyCharges' AS b, CASE WHEN count(*) >= 2 AND var_pop("MonthlyCharges") > 0 AND var_pop("MonthlyCharges") > 0 THEN 1.0 END AS r FROM telco_customers WHERE "MonthlyCharges" IS NOT NULL AND "MonthlyCharges" IS NOT NULL
UNION ALL SELECT 'MonthlyCharges' AS a, 'account_id' AS b, CASE WHEN count(*) >= 2 AND var_pop("MonthlyCharges") > 0 AND var_pop("account_id") > 0 THEN corr("MonthlyCharges", "account_id") END AS r FROM telco_customers WHERE "MonthlyCharges" IS NOT NULL AND "account_id" IS NOT NULL
UNION ALL SELECT 'MonthlyCharges' AS a, 'treatment' AS b, CASE WHEN count(*) >= 2 AND var_pop("MonthlyCharges") > 0 AND var_pop("treatment") > 0 THEN corr("MonthlyCharges", "treatment") END AS r FROM telco_customers WHERE "MonthlyCharges" IS NOT NULL AND "treatment" IS NOT NULL
UNION ALL SELECT 'account_id' AS a, 'SeniorCitizen' AS b, CASE WHEN count(*) >= 2 AND var_pop("account_id") > 0 AND var_pop("SeniorCitizen") > 0 THEN corr("account_id", "SeniorCitizen") END AS r FROM telco_customers WHERE "account_id" IS NOT NULL AND "SeniorCitizen" IS NOT NULL
UNION ALL SELECT 'account_id' AS a, 'tenure' AS b, CASE WHEN count(*) >= 2 AND var_pop("account_id") > 0 AND var_pop("tenure") > 0 THEN corr("account_id", "tenure") END AS r FROM telco_customers WHERE "account_id" IS NOT NULL AND "tenure" IS NOT NULL
UNION ALL SELECT 'account_id' AS a, 'MonthlyCharges' AS b, CASE WHEN count(*) >= 2 AND var_pop("account_id") > 0 AND var_pop("MonthlyCharges") > 0 THEN corr("account_id", "MonthlyCharges") END AS r FROM telco_customers WHERE "account_id" IS NOT NULL AND "MonthlyCharges" IS NOT NULL
UNION ALL SELECT 'account_id' AS a, 'account_id' AS b, CASE WHEN count(*) >= 2 AND var_pop("account_id") > 0 AND var_pop("account_id") > 0 THEN 1.0 END AS r FROM telco_customers WHERE "account_id" IS NOT NULL AND "account_id" IS NOT NULL
UNION ALL SELECT 'account_id' AS a, 'treatment' AS b, CASE WHEN count(*) >= 2 AND var_pop("account_id") > 0 AND var_pop("treatment") > 0 THEN corr("account_id", "treatment") END AS r FROM telco_customers WHERE "account_id" IS NOT NULL AND "treatment" IS NOT NULL
UNION ALL SELECT 'treatment' AS a, 'SeniorCitizen' AS b, CASE WHEN count(*) >= 2 AND var_pop("treatment") > 0 AND var_pop("SeniorCitizen") > 0 THEN corr("treatment", "SeniorCitizen") END AS r FROM telco_customers WHERE "treatment" IS NOT NULL AND "SeniorCitizen" IS NOT NULL
UNION ALL SELECT 'treatment' AS a, 'tenure' AS b, CASE WHEN count(*) >= 2 AND var_pop("treatment") > 0 AND var_pop("tenure") > 0 THEN corr("treatment", "tenure") END AS r FROM telco_customers WHERE "treatment" IS NOT NULL AND "tenure" IS NOT NULL
UNION ALL SELECT 'treatment' AS a, 'MonthlyCharges' AS b, CASE WHEN count(*) >= 2 AND var_pop("treatment") > 0 AND var_pop("MonthlyCharges") > 0 THEN corr("treatment", "MonthlyCharges") END AS r FROM telco_customers WHERE "treatment" IS NOT NULL AND "MonthlyCharges" IS NOT NULL
UNION ALL SELECT 'treatment' AS a, 'account_id' AS b, CASE WHEN count(*) >= 2 AND var_pop("treatment") > 0 AND var_pop("account_id") > 0 THEN corr("treatment", "account_id") END AS r FROM telco_customers WHERE "treatment" IS NOT NULL AND "account_id" IS NOT NULL
UNION ALL SELECT 'treatment' AS a, 'treatment' AS b, CASE WHEN count(*) >= 2 AND var_pop("treatment") > 0 AND var_pop("treatment") > 0 THEN 1.0 END AS r FROM telco_customers WHERE "treatment" IS NOT NULL AND "treatment" IS NOT NULL

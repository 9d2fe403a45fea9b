-- Summary statistics of the numeric columns with exact interpolated quartiles.
SELECT 'SeniorCitizen' AS "column", CAST(count("SeniorCitizen") AS BIGINT) AS count, avg("SeniorCitizen") AS mean, stddev_samp("SeniorCitizen") AS stddev, CAST(min("SeniorCitizen") AS DOUBLE) AS min, quantile_cont("SeniorCitizen", 0.25) AS p25, quantile_cont("SeniorCitizen", 0.5) AS p50, quantile_cont("SeniorCitizen", 0.75) AS p75, CAST(max("SeniorCitizen") AS DOUBLE) AS max FROM telco_customers
UNION ALL SELECT 'tenure' AS "column", CAST(count("tenure") AS BIGINT) AS count, avg("tenure") AS mean, stddev_samp("tenure") AS stddev, CAST(min("tenure") AS DOUBLE) AS min, quantile_cont("tenure", 0.25) AS p25, quantile_cont("tenure", 0.5) AS p50, quantile_cont("tenure", 0.75) AS p75, CAST(max("tenure") AS DOUBLE) AS max FROM telco_customers
UNION ALL SELECT 'MonthlyCharges' AS "column", CAST(count("MonthlyCharges") AS BIGINT) AS count, avg("MonthlyCharges") AS mean, stddev_samp("MonthlyCharges") AS stddev, CAST(min("MonthlyCharges") AS DOUBLE) AS min, quantile_cont("MonthlyCharges", 0.25) AS p25, quantile_cont("MonthlyCharges", 0.5) AS p50, quantile_cont("MonthlyCharges", 0.75) AS p75, CAST(max("MonthlyCharges") AS DOUBLE) AS max FROM telco_customers
UNION ALL SELECT 'account_id' AS "column", CAST(count("account_id") AS BIGINT) AS count, avg("account_id") AS mean, stddev_samp("account_id") AS stddev, CAST(min("account_id") AS DOUBLE) AS min, quantile_cont("account_id", 0.25) AS p25, quantile_cont("account_id", 0.5) AS p50, quantile_cont("account_id", 0.75) AS p75, CAST(max("account_id") AS DOUBLE) AS max FROM telco_customers
UNION ALL SELECT 'treatment' AS "column", CAST(count("treatment") AS BIGINT) AS count, avg("treatment") AS mean, stddev_samp("treatment") AS stddev, CAST(min("treatment") AS DOUBLE) AS min, quantile_cont("treatment", 0.25) AS p25, quantile_cont("treatment", 0.5) AS p50, quantile_cont("treatment", 0.75) AS p75, CAST(max("treatment") AS DOUBLE) AS max FROM telco_customers

-- Tenure and charges read as numbers, failures filled with the exact median.
WITH p AS (
  SELECT account_id, CAST(tenure AS DOUBLE) AS tenure, CAST(MonthlyCharges AS DOUBLE) AS monthlycharges,
    CASE WHEN regexp_full_match(regexp_replace(TotalCharges, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(TotalCharges, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS totalcharges FROM telco_customers),
m AS (SELECT quantile_cont(tenure, 0.5) AS t, quantile_cont(monthlycharges, 0.5) AS mc, quantile_cont(totalcharges, 0.5) AS tc FROM p),
c AS (SELECT account_id, coalesce(tenure, m.t) AS tenure, coalesce(monthlycharges, m.mc) AS monthlycharges,
  coalesce(totalcharges, m.tc) AS totalcharges FROM p, m)
SELECT * FROM c

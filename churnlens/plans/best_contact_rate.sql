-- The first maximum of each model version's profit curve.
WITH r AS (
  SELECT model_version,
    row_number() OVER (PARTITION BY model_version ORDER BY churn_score DESC, result_id) AS k,
    count(*) OVER (PARTITION BY model_version) AS n,
    sum(CAST(churn_score AS DECIMAL(18,3))) OVER (
      PARTITION BY model_version ORDER BY churn_score DESC, result_id ROWS UNBOUNDED PRECEDING) AS s
  FROM campaign_results WHERE churn_score IS NOT NULL),
c AS (
  SELECT model_version, k, CAST(k AS DOUBLE) / n AS contact_rate, 20 * s - 5 * k AS p
  FROM r WHERE k <= floor(CAST(0.3 AS DOUBLE) * n)),
b AS (
  SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY p DESC, k) AS pick FROM c)
SELECT model_version, CAST(k AS BIGINT) AS k, contact_rate, CAST(p AS DOUBLE) AS profit FROM b WHERE pick = 1

-- Rows each model version contacts: positions 1..k* of its profit curve.
WITH r AS (
  SELECT model_version, result_id, customerID, churn_score,
    row_number() OVER (PARTITION BY model_version ORDER BY churn_score DESC, result_id) AS k,
    count(*) OVER (PARTITION BY model_version) AS n,
    sum(CAST(churn_score AS DECIMAL(18,3))) OVER (
      PARTITION BY model_version ORDER BY churn_score DESC, result_id ROWS UNBOUNDED PRECEDING) AS s
  FROM campaign_results WHERE churn_score IS NOT NULL),
c AS (SELECT *, 20 * s - 5 * k AS p FROM r WHERE k <= floor(CAST(0.3 AS DOUBLE) * n)),
b AS (SELECT model_version, k AS kb FROM (
  SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY p DESC, k) AS pick FROM c) WHERE pick = 1)
SELECT c.model_version, CAST(c.k AS BIGINT) AS rank, result_id, customerID, churn_score,
  20.0 * churn_score - 5 AS expected_profit
FROM c JOIN b ON c.model_version = b.model_version WHERE c.k <= b.kb

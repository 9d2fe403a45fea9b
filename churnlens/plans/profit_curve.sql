-- Profit of each model version for every contact count k up to floor(0.3 n).
WITH r AS (
  SELECT model_version,
    row_number() OVER (PARTITION BY model_version ORDER BY churn_score DESC, result_id) AS k,
    count(*) OVER (PARTITION BY model_version) AS n,
    sum(CAST(churn_score AS DECIMAL(18,3))) OVER (
      PARTITION BY model_version ORDER BY churn_score DESC, result_id ROWS UNBOUNDED PRECEDING) AS s
  FROM campaign_results WHERE churn_score IS NOT NULL)
SELECT model_version, CAST(k AS BIGINT) AS k, CAST(k AS DOUBLE) / n AS contact_rate,
  CAST(20 * s - 5 * k AS DOUBLE) AS profit
FROM r WHERE k <= floor(CAST(0.3 AS DOUBLE) * n)

-- Return on spend when each model version's top 1,000 rows by churn score are contacted.
WITH r AS (
  SELECT model_version, CAST(churn_score AS DECIMAL(18,3)) AS s,
    row_number() OVER (PARTITION BY model_version ORDER BY churn_score DESC, result_id) AS k
  FROM campaign_results WHERE churn_score IS NOT NULL)
SELECT model_version, CAST(1000 AS BIGINT) AS k,
  CAST((20 * sum(s) - 5 * 1000) / (5 * 1000) AS DOUBLE) AS roi
FROM r WHERE k <= 1000 GROUP BY model_version

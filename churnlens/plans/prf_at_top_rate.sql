-- Precision, recall and F1 per model version when the top 30% by score are positive.
WITH r AS (
  SELECT model_version, churned,
    row_number() OVER (PARTITION BY model_version ORDER BY churn_score DESC, result_id) AS rk,
    floor(CAST(0.3 AS DOUBLE) * count(*) OVER (PARTITION BY model_version)) AS k
  FROM campaign_results WHERE churn_score IS NOT NULL AND churned IS NOT NULL),
a AS (
  SELECT model_version, max(k) AS k,
    count(*) FILTER (WHERE rk <= k AND churned = 1) AS tp,
    count(*) FILTER (WHERE rk <= k AND churned <> 1) AS fp,
    count(*) FILTER (WHERE rk > k AND churned = 1) AS fn
  FROM r GROUP BY model_version),
b AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall FROM a)
SELECT model_version, CAST(k AS BIGINT) AS k, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM b

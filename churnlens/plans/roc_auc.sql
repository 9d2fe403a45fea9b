-- Exact ROC AUC per model version: share of (positive, negative) pairs ranked right, ties half.
WITH s AS (
  SELECT model_version, churn_score, count(*) FILTER (WHERE churned = 1) AS pos,
    count(*) FILTER (WHERE churned <> 1) AS neg
  FROM campaign_results WHERE churn_score IS NOT NULL AND churned IS NOT NULL
  GROUP BY model_version, churn_score),
c AS (
  SELECT *, sum(pos) OVER (PARTITION BY model_version ORDER BY churn_score DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS above FROM s)
SELECT model_version, CAST(sum(pos + neg) AS BIGINT) AS rows, CAST(sum(pos) AS BIGINT) AS positives,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN
    CAST(sum(neg * (coalesce(above, 0) + pos / 2.0)) AS DOUBLE) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
FROM c GROUP BY model_version

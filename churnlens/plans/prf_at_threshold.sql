-- Precision, recall and F1 per model version at score >= 0.5.
WITH a AS (
  SELECT model_version,
    count(*) FILTER (WHERE churn_score >= 0.5 AND churned = 1) AS tp,
    count(*) FILTER (WHERE churn_score >= 0.5 AND churned <> 1) AS fp,
    count(*) FILTER (WHERE churn_score < 0.5 AND churned = 1) AS fn
  FROM campaign_results WHERE churn_score IS NOT NULL AND churned IS NOT NULL GROUP BY model_version),
b AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall FROM a)
SELECT model_version, 0.5::DOUBLE AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
  CAST(fn AS BIGINT) AS fn, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM b

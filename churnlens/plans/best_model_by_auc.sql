-- Best version of each model family by exact ROC AUC, ties to the smallest name.
WITH s AS (
  SELECT model_version, churn_score, count(*) FILTER (WHERE churned = 1) AS pos,
    count(*) FILTER (WHERE churned <> 1) AS neg
  FROM campaign_results WHERE churn_score IS NOT NULL AND churned IS NOT NULL
  GROUP BY model_version, churn_score),
c AS (
  SELECT *, sum(pos) OVER (PARTITION BY model_version ORDER BY churn_score DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS above FROM s),
a AS (
  SELECT model_version, regexp_replace(model_version, '^(.*)-v.*$', '\1') AS family,
    CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN
      CAST(sum(neg * (coalesce(above, 0) + pos / 2.0)) AS DOUBLE) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
  FROM c GROUP BY model_version),
r AS (
  SELECT *, row_number() OVER (PARTITION BY family ORDER BY auc DESC, model_version) AS pick,
    count(*) OVER (PARTITION BY family) AS candidates
  FROM a WHERE auc IS NOT NULL)
SELECT family, model_version AS best_model_version, auc, CAST(candidates AS INTEGER) AS candidates FROM r WHERE pick = 1

-- The eight-metric report per model version as name-value rows.
WITH base AS (SELECT * FROM campaign_results WHERE churn_score IS NOT NULL AND churned IS NOT NULL),
s AS (
  SELECT model_version, churn_score, count(*) FILTER (WHERE churned = 1) AS pos,
    count(*) FILTER (WHERE churned <> 1) AS neg FROM base GROUP BY model_version, churn_score),
c AS (
  SELECT *, sum(pos) OVER (PARTITION BY model_version ORDER BY churn_score DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS above FROM s),
auc AS (
  SELECT model_version, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN
    CAST(sum(neg * (coalesce(above, 0) + pos / 2.0)) AS DOUBLE) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS v
  FROM c GROUP BY model_version),
ll AS (
  SELECT model_version, avg(-(churned * ln(least(greatest(churn_score, 1e-15), 1 - 1e-15))
      + (1 - churned) * ln(1 - least(greatest(churn_score, 1e-15), 1 - 1e-15)))) AS v
  FROM base GROUP BY model_version),
t AS (
  SELECT model_version, count(*) FILTER (WHERE churn_score >= 0.5 AND churned = 1) AS tp,
    count(*) FILTER (WHERE churn_score >= 0.5 AND churned <> 1) AS fp,
    count(*) FILTER (WHERE churn_score < 0.5 AND churned = 1) AS fn FROM base GROUP BY model_version),
r AS (
  SELECT model_version, churned,
    row_number() OVER (PARTITION BY model_version ORDER BY churn_score DESC, result_id) AS rk,
    floor(CAST(0.3 AS DOUBLE) * count(*) OVER (PARTITION BY model_version)) AS k FROM base),
tk AS (
  SELECT model_version, count(*) FILTER (WHERE rk <= k AND churned = 1) AS tp,
    count(*) FILTER (WHERE rk <= k AND churned <> 1) AS fp,
    count(*) FILTER (WHERE rk > k AND churned = 1) AS fn FROM r GROUP BY model_version),
prf AS (
  SELECT model_version, suffix,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS p,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS rc
  FROM (SELECT *, '0.5' AS suffix FROM t UNION ALL SELECT *, 'top30pct' FROM tk))
SELECT model_version, 'auc' AS metric, v AS value FROM auc
UNION ALL SELECT model_version, 'logloss', v FROM ll
UNION ALL SELECT model_version, 'precision@' || suffix, p FROM prf
UNION ALL SELECT model_version, 'recall@' || suffix, rc FROM prf
UNION ALL SELECT model_version, 'f1@' || suffix, CASE WHEN p + rc = 0 THEN 0.0 ELSE 2 * p * rc / (p + rc) END FROM prf

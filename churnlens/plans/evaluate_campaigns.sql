-- Best profit and Qini area per model version.
WITH r AS (
  SELECT model_version,
    row_number() OVER (PARTITION BY model_version ORDER BY churn_score DESC, result_id) AS k,
    count(*) OVER (PARTITION BY model_version) AS n,
    sum(CAST(churn_score AS DECIMAL(18,3))) OVER (
      PARTITION BY model_version ORDER BY churn_score DESC, result_id ROWS UNBOUNDED PRECEDING) AS s
  FROM campaign_results WHERE churn_score IS NOT NULL),
c AS (SELECT model_version, k, CAST(k AS DOUBLE) / n AS rate, 20 * s - 5 * k AS p
      FROM r WHERE k <= floor(CAST(0.3 AS DOUBLE) * n)),
b AS (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY p DESC, k) AS pick FROM c),
q AS (
  SELECT model_version, row_number() OVER w AS k,
    sum(2 * treatment * churned - treatment - churned) OVER (w ROWS UNBOUNDED PRECEDING) AS q
  FROM campaign_results
  WHERE uplift_score IS NOT NULL AND churned IS NOT NULL AND treatment IN (0, 1)
  WINDOW w AS (PARTITION BY model_version ORDER BY uplift_score DESC, result_id)),
a AS (SELECT model_version, (sum(q) - (arg_min(q, k) + arg_max(q, k)) / 2.0) / count(*) AS auc_qini
      FROM q GROUP BY model_version),
v AS (SELECT DISTINCT model_version FROM campaign_results)
SELECT v.model_version, CAST(b.p AS DOUBLE) AS max_profit, b.rate AS contact_rate_at_max, a.auc_qini
FROM v LEFT JOIN b ON v.model_version = b.model_version AND b.pick = 1
LEFT JOIN a ON v.model_version = a.model_version

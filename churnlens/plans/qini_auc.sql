-- Trapezoid area under each model version's mismatch Qini curve.
WITH r AS (
  SELECT model_version,
    row_number() OVER w AS k,
    sum(2 * treatment * churned - treatment - churned) OVER (w ROWS UNBOUNDED PRECEDING) AS q
  FROM campaign_results
  WHERE uplift_score IS NOT NULL AND churned IS NOT NULL AND treatment IN (0, 1)
  WINDOW w AS (PARTITION BY model_version ORDER BY uplift_score DESC, result_id))
SELECT model_version, CAST(count(*) AS BIGINT) AS rows,
  (sum(q) - (arg_min(q, k) + arg_max(q, k)) / 2.0) / count(*) AS auc_qini
FROM r GROUP BY model_version

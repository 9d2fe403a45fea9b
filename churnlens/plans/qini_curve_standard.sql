-- Published Qini curve: treated churners minus control churners scaled to the treated count.
WITH r AS (
  SELECT model_version,
    row_number() OVER w AS k, count(*) OVER (PARTITION BY model_version) AS n,
    sum(treatment) OVER (w ROWS UNBOUNDED PRECEDING) AS nt,
    sum(treatment * churned) OVER (w ROWS UNBOUNDED PRECEDING) AS yt,
    sum(1 - treatment) OVER (w ROWS UNBOUNDED PRECEDING) AS nc,
    sum((1 - treatment) * churned) OVER (w ROWS UNBOUNDED PRECEDING) AS yc
  FROM campaign_results
  WHERE uplift_score IS NOT NULL AND churned IS NOT NULL AND treatment IN (0, 1)
  WINDOW w AS (PARTITION BY model_version ORDER BY uplift_score DESC, result_id))
SELECT model_version, CAST(k AS BIGINT) AS k, CAST(k AS DOUBLE) / n AS rate,
  CAST(yt - CASE WHEN nc = 0 THEN 0 ELSE CAST(yc AS DOUBLE) * nt / nc END AS DOUBLE) AS qini FROM r

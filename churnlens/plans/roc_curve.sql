-- ROC points per model version: origin, then distinct scores with collinear inner points dropped.
WITH s AS (
  SELECT model_version, churn_score, count(*) FILTER (WHERE churned = 1) AS pos,
    count(*) FILTER (WHERE churned <> 1) AS neg
  FROM campaign_results WHERE churn_score IS NOT NULL AND churned IS NOT NULL
  GROUP BY model_version, churn_score),
c AS (
  SELECT model_version, churn_score,
    sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
    sum(pos) OVER (PARTITION BY model_version) AS P, sum(neg) OVER (PARTITION BY model_version) AS N
  FROM s WINDOW w AS (PARTITION BY model_version ORDER BY churn_score DESC ROWS UNBOUNDED PRECEDING)),
d AS (
  SELECT *, lag(tp) OVER o AS tp0, lead(tp) OVER o AS tp2, lag(fp) OVER o AS fp0, lead(fp) OVER o AS fp2
  FROM c WHERE P > 0 AND N > 0 WINDOW o AS (PARTITION BY model_version ORDER BY churn_score DESC)),
k AS (
  SELECT * FROM d WHERE tp0 IS NULL OR tp2 IS NULL OR NOT (fp - fp0 = fp2 - fp AND tp - tp0 = tp2 - tp))
SELECT model_version, CAST(row_number() OVER (PARTITION BY model_version ORDER BY churn_score DESC) AS INTEGER) AS point,
  churn_score AS threshold, CAST(fp AS DOUBLE) / N AS fpr, CAST(tp AS DOUBLE) / P AS tpr FROM k
UNION ALL
SELECT DISTINCT model_version, 0, 'Infinity'::DOUBLE, 0.0, 0.0 FROM d

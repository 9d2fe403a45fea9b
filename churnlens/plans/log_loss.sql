-- Mean clipped binary cross-entropy per model version.
SELECT model_version, CAST(count(*) AS BIGINT) AS rows,
  avg(-(churned * ln(least(greatest(churn_score, 1e-15), 1 - 1e-15))
      + (1 - churned) * ln(1 - least(greatest(churn_score, 1e-15), 1 - 1e-15)))) AS logloss
FROM campaign_results WHERE churn_score IS NOT NULL AND churned IS NOT NULL GROUP BY model_version

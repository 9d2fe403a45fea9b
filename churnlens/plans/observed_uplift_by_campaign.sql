-- Churn rate of treated against control rows per campaign.
SELECT campaign,
  CAST(count(*) FILTER (WHERE treatment = 1) AS BIGINT) AS treated,
  CAST(count(*) FILTER (WHERE treatment = 0) AS BIGINT) AS control,
  avg(CAST(churned AS DOUBLE)) FILTER (WHERE treatment = 1) AS treated_churn_rate,
  avg(CAST(churned AS DOUBLE)) FILTER (WHERE treatment = 0) AS control_churn_rate,
  avg(CAST(churned AS DOUBLE)) FILTER (WHERE treatment = 1) - avg(CAST(churned AS DOUBLE)) FILTER (WHERE treatment = 0) AS observed_uplift
FROM campaign_results WHERE treatment IN (0, 1) AND churned IS NOT NULL GROUP BY campaign

-- Each session with the last churn score that the customer had by then; of scores of one time the highest.
WITH a AS (SELECT DISTINCT customerID, account_id FROM telco_customers WHERE account_id IS NOT NULL),
f AS (
  SELECT account_id, CAST(scored_at AS TIMESTAMP) AS scored_at, churn_score, model_version
  FROM campaign_results JOIN a USING (customerID) WHERE churn_score IS NOT NULL AND scored_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id, scored_at ORDER BY churn_score DESC, model_version DESC) = 1)
SELECT s.customer_id, CAST(s.timestamp AS TIMESTAMP) AS timestamp, s.payment_failure, s.support_ticket, s.add_on_click,
  f.scored_at, f.churn_score, f.model_version
FROM (SELECT * FROM customer_sessions WHERE customer_id IS NOT NULL AND timestamp IS NOT NULL) s
ASOF LEFT JOIN f ON s.customer_id = f.account_id AND CAST(s.timestamp AS TIMESTAMP) >= f.scored_at

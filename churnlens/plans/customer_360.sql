-- Each account's churn flag with its session features; accounts without sessions get zeros.
WITH a AS (
  SELECT account_id, max(CASE WHEN lower(regexp_replace(Churn, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'))
    IN ('yes', 'true', '1') THEN 1 ELSE 0 END) AS churn_flag
  FROM telco_customers GROUP BY account_id),
s AS (
  SELECT customer_id, count(timestamp) AS sess_count, avg(pages_viewed) AS pages_mean,
    coalesce(sum(session_minutes), 0.0) AS minutes_sum, sum(payment_failure) AS pay_fail_sum,
    sum(support_ticket) AS support_sum, sum(add_on_click) AS add_on_sum
  FROM customer_sessions WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT a.account_id, CAST(a.churn_flag AS INTEGER) AS churn_flag, CAST(coalesce(sess_count, 0) AS BIGINT) AS sess_count,
  pages_mean, coalesce(minutes_sum, 0.0) AS minutes_sum, CAST(coalesce(pay_fail_sum, 0) AS BIGINT) AS pay_fail_sum,
  CAST(coalesce(support_sum, 0) AS BIGINT) AS support_sum, CAST(coalesce(add_on_sum, 0) AS BIGINT) AS add_on_sum
FROM a LEFT JOIN s ON a.account_id = s.customer_id

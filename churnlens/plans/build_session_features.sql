-- Per-customer session count and activity sums over the session telemetry.
SELECT customer_id, CAST(count(timestamp) AS BIGINT) AS sess_count, avg(pages_viewed) AS pages_mean,
  coalesce(sum(session_minutes), 0.0) AS minutes_sum, CAST(sum(payment_failure) AS BIGINT) AS pay_fail_sum,
  CAST(sum(support_ticket) AS BIGINT) AS support_sum, CAST(sum(add_on_click) AS BIGINT) AS add_on_sum
FROM customer_sessions WHERE customer_id IS NOT NULL GROUP BY customer_id

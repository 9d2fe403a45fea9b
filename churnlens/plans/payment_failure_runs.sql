-- Longest run of failed payments per customer: within a run, both row numbers grow together.
WITH m AS (
  SELECT customer_id, CAST(timestamp AS TIMESTAMP) AS moment, coalesce(max(payment_failure), 0) AS failed
  FROM customer_sessions WHERE customer_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL),
n AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY moment) - row_number() OVER (PARTITION BY customer_id, failed ORDER BY moment) AS run FROM m),
r AS (
  SELECT customer_id, count(*) AS failures, min(moment) AS first_failure, max(moment) AS last_failure FROM n WHERE failed = 1 GROUP BY customer_id, run)
SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY failures DESC, last_failure DESC) = 1

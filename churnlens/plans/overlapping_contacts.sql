-- Contacts within 30 days of earlier contacts of the same customer, by comparing every two of them.
WITH c AS (SELECT DISTINCT result_id, customerID, campaign, CAST(scored_at AS TIMESTAMP) AS scored_at FROM campaign_results WHERE treatment = 1)
SELECT a.result_id, a.customerID, a.campaign, a.scored_at, count(*) AS contacts_before,
  arg_max(b.result_id, (b.scored_at, b.result_id)) AS previous_id, arg_max(b.campaign, (b.scored_at, b.result_id)) AS previous_campaign,
  max(b.scored_at) AS previous_at
FROM c a JOIN c b ON a.customerID = b.customerID AND b.scored_at >= a.scored_at - INTERVAL 30 DAY
  AND (b.scored_at < a.scored_at OR (b.scored_at = a.scored_at AND b.result_id < a.result_id))
GROUP BY ALL

-- from one billable click to the next: the first at least 30 seconds later
WITH RECURSIVE sent AS ({admitted}),
once AS (SELECT DISTINCT user_id, ad_id, ms, area, city FROM sent),
times AS (SELECT DISTINCT user_id, ad_id, ms FROM once),
steps AS (SELECT *, min(ms) OVER (PARTITION BY user_id, ad_id ORDER BY ms RANGE BETWEEN 30000 FOLLOWING AND UNBOUNDED FOLLOWING) AS next
          FROM times),
paid AS (
  SELECT user_id, ad_id, min(ms) AS ms FROM times GROUP BY user_id, ad_id
  UNION ALL
  SELECT s.user_id, s.ad_id, s.next FROM paid p JOIN steps s ON s.user_id = p.user_id AND s.ad_id = p.ad_id AND s.ms = p.ms WHERE s.next IS NOT NULL),
days AS (
  SELECT ms, ad_id, 1 AS clicks, 0 AS kept, 0 AS billable FROM sent
  UNION ALL SELECT ms, ad_id, 0, 1, 0 FROM once
  UNION ALL SELECT ms, ad_id, 0, 0, 1 FROM paid)
SELECT CAST(epoch_ms(ms) AS DATE) AS day, ad_id, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(clicks) - sum(kept) AS BIGINT) AS resent,
  CAST(sum(kept) - sum(billable) AS BIGINT) AS repeated, CAST(sum(billable) AS BIGINT) AS billable
FROM days GROUP BY 1, 2

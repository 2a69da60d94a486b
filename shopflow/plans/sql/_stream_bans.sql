-- shared: users the ad stream bans, with the arrival batch (5 s) that tripped the ban
WITH b AS (SELECT *, CAST(floor(epoch_ms(arrival_ts) / 5000) AS BIGINT) AS batch FROM ({ad_clicks}) c
           WHERE NOT EXISTS (SELECT 1 FROM ad_blacklist l WHERE l.user_id = c.user_id)),
pb AS (SELECT user_id, day, ad_id, batch, count(*) AS n FROM b GROUP BY ALL),
run AS (SELECT *, sum(n) OVER (PARTITION BY user_id, day, ad_id ORDER BY batch ROWS UNBOUNDED PRECEDING) AS r FROM pb)
SELECT user_id, min(batch) AS ban_batch FROM run WHERE r >= 1000 GROUP BY user_id

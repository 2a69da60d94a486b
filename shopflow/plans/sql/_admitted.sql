-- shared: clicks the ad stream admits: not on the stored list, and not after the user's ban batch
SELECT c.*, CAST(floor(epoch_ms(c.arrival_ts) / 5000) AS BIGINT) AS batch FROM ({ad_clicks}) c
LEFT JOIN ({stream_bans}) x ON x.user_id = c.user_id
WHERE NOT EXISTS (SELECT 1 FROM ad_blacklist l WHERE l.user_id = c.user_id)
  AND (x.ban_batch IS NULL OR CAST(floor(epoch_ms(c.arrival_ts) / 5000) AS BIGINT) <= x.ban_batch)

SELECT user_id, CAST(min(added_ts) AS TIMESTAMP) AS banned_at FROM ad_blacklist GROUP BY user_id
UNION ALL
SELECT user_id, epoch_ms((ban_batch + 1) * 5000) FROM ({stream_bans}) x
WHERE NOT EXISTS (SELECT 1 FROM ad_blacklist l WHERE l.user_id = x.user_id)

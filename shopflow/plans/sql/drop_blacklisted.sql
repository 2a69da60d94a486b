SELECT log_id, ts, day, area, city, user_id, ad_id FROM ({ad_clicks}) c
WHERE NOT EXISTS (SELECT 1 FROM ad_blacklist b WHERE b.user_id = c.user_id)

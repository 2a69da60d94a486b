SELECT DISTINCT user_id FROM (
  SELECT user_id, count(*) AS clicks FROM ({ad_clicks}) GROUP BY day, ad_id, user_id
) WHERE clicks >= 1000

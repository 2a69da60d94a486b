SELECT day, ad_id, user_id, count(*) AS clicks FROM ({ad_clicks}) GROUP BY day, ad_id, user_id

SELECT day, area, ad_id, count(*) AS clicks FROM ({ad_clicks}) GROUP BY day, area, ad_id

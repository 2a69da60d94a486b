SELECT day, area, city, ad_id, count(*) AS clicks FROM ({ad_clicks}) GROUP BY day, area, city, ad_id

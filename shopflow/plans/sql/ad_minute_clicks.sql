SELECT ad_id, date_trunc('minute', ts) AS minute, count(*) AS clicks FROM ({ad_clicks}) GROUP BY ALL

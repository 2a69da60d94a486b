SELECT day, area, city, ad_id, count(*) AS clicks FROM ({admitted}) GROUP BY day, area, city, ad_id

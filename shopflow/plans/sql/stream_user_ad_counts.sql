SELECT day, ad_id, user_id, count(*) AS clicks FROM ({admitted}) GROUP BY day, ad_id, user_id

SELECT log_id, ts, day, area, city, user_id, ad_id FROM ({admitted})

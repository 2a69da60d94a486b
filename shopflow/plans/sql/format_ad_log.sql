SELECT log_id, concat_ws(' ', CAST(ms AS VARCHAR), area, city, user_id, ad_id) AS value FROM ({ad_clicks})

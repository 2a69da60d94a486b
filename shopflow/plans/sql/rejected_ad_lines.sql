SELECT log_id, value,
       CASE WHEN len(string_split(value, ' ')) < 5 THEN 'too_few_fields' ELSE 'bad_time' END AS reason
FROM ad_log
WHERE log_id NOT IN (SELECT log_id FROM ({ad_clicks}))

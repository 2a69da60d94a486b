-- shared: visits with the date and action time read strictly
SELECT *,
  CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS sdate,
  CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN TRY_STRPTIME(action_time, '%Y-%m-%d %H:%M:%S') END AS stime
FROM user_visit_info

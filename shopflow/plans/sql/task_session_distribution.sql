WITH r AS ({task_visits}),
s AS (
  SELECT task_id, session_id,
    coalesce(max(epoch_ms(CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_STRPTIME(action_time, '%Y-%m-%d %H:%M:%S') END))
           - min(epoch_ms(CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_STRPTIME(action_time, '%Y-%m-%d %H:%M:%S') END)), 0) AS duration_ms,
    count(*) AS steps
  FROM r GROUP BY task_id, session_id
), b AS (
  SELECT task_id, 'duration' AS metric, CASE WHEN duration_ms <= 10000 THEN 'visit_less_10000' ELSE 'visit_than_10000' END AS bucket FROM s
  UNION ALL
  SELECT task_id, 'steps', CASE WHEN steps <= 5 THEN 'step_less_5' ELSE 'step_than_5' END FROM s
)
SELECT task_id, metric, bucket, count(*) AS sessions,
       count(*) / (SELECT count(*) FROM s WHERE s.task_id = b.task_id) AS share
FROM b GROUP BY task_id, metric, bucket

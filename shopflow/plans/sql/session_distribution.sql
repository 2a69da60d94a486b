WITH s AS (
  SELECT session_id, coalesce(max(epoch_ms(stime)) - min(epoch_ms(stime)), 0) AS duration_ms, count(*) AS steps
  FROM ({strict_visits}) GROUP BY session_id
), b AS (
  SELECT 'duration' AS metric, CASE WHEN duration_ms <= 10000 THEN 'visit_less_10000' ELSE 'visit_than_10000' END AS bucket FROM s
  UNION ALL
  SELECT 'steps', CASE WHEN steps <= 5 THEN 'step_less_5' ELSE 'step_than_5' END FROM s
)
SELECT metric, bucket, count(*) AS sessions, count(*) / (SELECT count(*) FROM s) AS share
FROM b GROUP BY metric, bucket

WITH v AS (SELECT user_id, session_id, stime FROM ({strict_visits}) WHERE stime IS NOT NULL),
g AS (SELECT *, coalesce(stime - lag(stime) OVER (PARTITION BY user_id ORDER BY stime) > INTERVAL 30 MINUTES, true) AS new FROM v),
s AS (SELECT *, count(*) FILTER (WHERE new) OVER (PARTITION BY user_id ORDER BY stime) AS number FROM g)
SELECT user_id, min(stime) AS started_at, max(stime) AS ended_at, count(*) AS actions, count(DISTINCT session_id) AS session_ids
FROM s GROUP BY user_id, number

WITH v AS (SELECT sdate AS day, user_id, session_id FROM ({strict_visits}) WHERE sdate IS NOT NULL),
u AS (SELECT DISTINCT day, user_id FROM v),
d AS (SELECT day, count(*) AS actions, count(DISTINCT session_id) AS sessions FROM v GROUP BY day)
SELECT d.day, d.actions, d.sessions,
       count(DISTINCT u.user_id) FILTER (WHERE u.day = d.day) AS users_1,
       count(DISTINCT u.user_id) FILTER (WHERE u.day > d.day - 7) AS users_7,
       count(DISTINCT u.user_id) AS users_28
FROM d JOIN u ON u.day <= d.day AND u.day > d.day - 28
GROUP BY ALL

SELECT t.task_id, count(r.task_id) AS visits, count(DISTINCT r.session_id) AS sessions, count(DISTINCT r.user_id) AS users
FROM (SELECT task_id FROM ({conditions}) WHERE valid) t LEFT JOIN ({task_visits}) r ON r.task_id = t.task_id
GROUP BY t.task_id

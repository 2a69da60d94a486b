SELECT category_id, session_id, count(*) AS touches
FROM ({session_touches:user_visit_info:}) GROUP BY category_id, session_id

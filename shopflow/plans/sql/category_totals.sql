SELECT category_id, count(*) AS category_total
FROM ({session_touches:user_visit_info:}) GROUP BY category_id

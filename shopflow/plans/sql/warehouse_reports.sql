SELECT task_id, 'sessions' AS report, bucket AS item, sessions AS value FROM ({task_session_distribution})
UNION ALL SELECT task_id, 'categories', CAST(category_id AS VARCHAR), click_count FROM ({task_top_categories})
UNION ALL SELECT task_id, 'category_sessions', concat(category_id, ':', session_id), session_count FROM ({offline_report})

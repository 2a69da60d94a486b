SELECT rank, category_id, category_total FROM (
  SELECT category_id, category_total,
         CAST(row_number() OVER (ORDER BY category_total DESC, category_id) AS BIGINT) AS rank
  FROM (SELECT category_id, count(*) AS category_total FROM ({session_touches:user_visit_info:}) GROUP BY category_id)
) WHERE rank <= 10

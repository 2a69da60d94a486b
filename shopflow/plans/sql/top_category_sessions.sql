WITH sc AS (SELECT category_id, session_id, count(*) AS touches
            FROM ({session_touches:user_visit_info:}) GROUP BY category_id, session_id),
tot AS (SELECT category_id, sum(touches) AS category_total FROM sc GROUP BY category_id),
top AS (SELECT * FROM tot ORDER BY category_total DESC, category_id LIMIT 10)
SELECT category_id, category_total, session_id, session_count, rank FROM (
  SELECT sc.category_id, CAST(top.category_total AS BIGINT) AS category_total, sc.session_id,
         sc.touches AS session_count,
         CAST(row_number() OVER (PARTITION BY sc.category_id ORDER BY sc.touches DESC, sc.session_id) AS BIGINT) AS rank
  FROM sc JOIN top USING (category_id)
) WHERE rank <= 10

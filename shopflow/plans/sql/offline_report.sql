WITH sc AS (SELECT task_id, category_id, session_id, count(*) AS touches
            FROM ({session_touches:task_visits:task_id}) GROUP BY task_id, category_id, session_id),
tot AS (SELECT task_id, category_id, sum(touches) AS category_total FROM sc GROUP BY task_id, category_id),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY category_total DESC, category_id) AS cr FROM tot) WHERE cr <= 10)
SELECT task_id, category_id, category_total, session_id, session_count, rank FROM (
  SELECT sc.task_id, sc.category_id, CAST(top.category_total AS BIGINT) AS category_total, sc.session_id,
         sc.touches AS session_count,
         CAST(row_number() OVER (PARTITION BY sc.task_id, sc.category_id ORDER BY sc.touches DESC, sc.session_id) AS BIGINT) AS rank
  FROM sc JOIN top USING (task_id, category_id)
) WHERE rank <= 10

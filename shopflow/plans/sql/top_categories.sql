SELECT 'adhoc' AS task_id, rank, category_id, click_count, order_count, pay_count FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS BIGINT) AS rank
  FROM (
    SELECT category_id,
      count(*) FILTER (WHERE kind = 'click') AS click_count,
      count(*) FILTER (WHERE kind = 'order') AS order_count,
      count(*) FILTER (WHERE kind = 'pay') AS pay_count
    FROM ({report_actions:user_visit_info:}) GROUP BY category_id
  )
) WHERE rank <= 10

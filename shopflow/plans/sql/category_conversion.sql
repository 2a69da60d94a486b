-- category_conversion: per category, sessions with each signal and the click-to-order / click-to-pay shares
WITH signals AS (
  SELECT session_id, click_category_id AS category_id, 1 AS kind FROM user_visit_info
  WHERE click_category_id IS NOT NULL AND click_category_id <> -1
  UNION ALL
  SELECT session_id, unnest({order_ids}) AS category_id, 2 AS kind FROM user_visit_info
  WHERE order_category_ids IS NOT NULL AND order_category_ids <> ''
  UNION ALL
  SELECT session_id, unnest({pay_ids}) AS category_id, 3 AS kind FROM user_visit_info
  WHERE pay_category_ids IS NOT NULL AND pay_category_ids <> ''
), per_session AS (
  SELECT category_id, session_id,
         max(CASE WHEN kind = 1 THEN 1 ELSE 0 END) AS c,
         max(CASE WHEN kind = 2 THEN 1 ELSE 0 END) AS o,
         max(CASE WHEN kind = 3 THEN 1 ELSE 0 END) AS p
  FROM signals GROUP BY category_id, session_id
), counted AS (
  SELECT category_id, CAST(sum(c) AS BIGINT) AS clicked_sessions, CAST(sum(o) AS BIGINT) AS ordered_sessions,
         CAST(sum(p) AS BIGINT) AS paid_sessions, sum(c * o) AS co, sum(c * p) AS cp
  FROM per_session GROUP BY category_id
)
SELECT category_id, clicked_sessions, ordered_sessions, paid_sessions,
       CASE WHEN clicked_sessions > 0 THEN co / clicked_sessions END AS click_to_order,
       CASE WHEN clicked_sessions > 0 THEN cp / clicked_sessions END AS click_to_pay
FROM counted

WITH actions AS (
  SELECT DISTINCT * FROM ({strict_visits}) WHERE stime IS NOT NULL),
kinds AS (
  SELECT *, CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
                 WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> '' THEN 'pay'
                 WHEN order_category_ids IS NOT NULL AND order_category_ids <> '' THEN 'order'
                 WHEN search_keyword IS NOT NULL THEN 'search' ELSE 'none' END AS kind
  FROM actions),
known AS (
  SELECT user_id,
    CASE WHEN count(age) = count(*) AND min(age) = max(age) THEN min(age) END AS age,
    CASE WHEN count(gender) = count(*) AND min(gender) = max(gender) THEN min(gender) END AS gender
  FROM user_info GROUP BY user_id)
SELECT stime AS action_ts, CAST(stime AS DATE) AS day, k.user_id, session_id, page_id, kind, search_keyword,
  coalesce(CASE kind WHEN 'click' THEN [click_category_id] WHEN 'order' THEN {order_ids} WHEN 'pay' THEN {pay_ids} END, []) AS category_ids,
  coalesce(CASE kind WHEN 'click' THEN CASE WHEN click_product_id <> -1 THEN [click_product_id] END
                     WHEN 'order' THEN {order_products} WHEN 'pay' THEN {pay_products} END, []) AS product_ids,
  city_name, area, age, gender
FROM kinds k LEFT JOIN city_info c ON c.city_id = k.city_id LEFT JOIN known u ON u.user_id = k.user_id

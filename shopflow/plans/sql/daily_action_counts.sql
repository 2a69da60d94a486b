SELECT date,
  CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
       WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> '' THEN 'pay'
       WHEN order_category_ids IS NOT NULL AND order_category_ids <> '' THEN 'order'
       WHEN search_keyword IS NOT NULL THEN 'search' ELSE 'none' END AS kind,
  count(*) AS rows
FROM user_visit_info GROUP BY ALL

-- shared: each valid task's filtered visits, with task_id
SELECT t.task_id, v.date, v.user_id, v.session_id, v.page_id, v.action_time, v.search_keyword, v.click_category_id,
       v.click_product_id, v.order_category_ids, v.order_product_ids, v.pay_category_ids, v.pay_product_ids, v.city_id
FROM ({strict_visits}) v
JOIN user_info u ON v.user_id = u.user_id
JOIN (SELECT * FROM ({conditions}) WHERE valid) t
  ON (t.start_date IS NULL OR v.sdate >= t.start_date) AND (t.end_date IS NULL OR v.sdate <= t.end_date)
 AND (t.start_age IS NULL OR u.age >= t.start_age) AND (t.end_age IS NULL OR u.age <= t.end_age)

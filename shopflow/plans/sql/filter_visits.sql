SELECT v.date, v.user_id, v.session_id, v.page_id, v.action_time, v.search_keyword, v.click_category_id,
       v.click_product_id, v.order_category_ids, v.order_product_ids, v.pay_category_ids, v.pay_product_ids, v.city_id
FROM ({strict_visits}) v JOIN user_info u ON v.user_id = u.user_id
WHERE v.sdate BETWEEN DATE '2026-03-05' AND DATE '2026-03-20' AND u.age BETWEEN 20 AND 50

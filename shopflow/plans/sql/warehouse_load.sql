SELECT 'user_visit_info' AS table_name, count(*) AS rows FROM user_visit_info
UNION ALL SELECT 'user_info', count(*) FROM user_info
UNION ALL SELECT 'product_info', count(*) FROM product_info
UNION ALL SELECT 'city_info', count(*) FROM city_info

WITH ids AS (SELECT user_id FROM user_info UNION SELECT user_id FROM user_visit_info UNION SELECT user_id FROM purchases),
seen AS (SELECT user_id, count(*) AS actions, count(DISTINCT session_id) AS sessions, max(stime) AS last_seen
         FROM ({strict_visits}) GROUP BY user_id),
cities AS (SELECT user_id, city_id, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, city_id) AS place
           FROM user_visit_info WHERE city_id IN (SELECT city_id FROM city_info) GROUP BY user_id, city_id),
categories AS (SELECT user_id, category_id, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category_id) AS place
               FROM ({session_touches:user_visit_info:user_id}) GROUP BY user_id, category_id),
clicks AS (SELECT user_id, count(*) AS ad_clicks FROM ({ad_clicks}) GROUP BY user_id),
bought AS (SELECT user_id, count(*) FILTER (kind = 'order') AS orders, sum(amount_cents) FILTER (kind = 'pay') AS paid_cents
           FROM purchases GROUP BY user_id)
SELECT i.user_id, i.user_id IN (SELECT user_id FROM user_info) AS registered, coalesce(actions, 0), coalesce(sessions, 0), last_seen,
  c.city_id, t.category_id, coalesce(ad_clicks, 0), coalesce(orders, 0), CAST(coalesce(paid_cents, 0) AS BIGINT)
FROM ids i
LEFT JOIN seen s ON s.user_id = i.user_id
LEFT JOIN cities c ON c.user_id = i.user_id AND c.place = 1
LEFT JOIN categories t ON t.user_id = i.user_id AND t.place = 1
LEFT JOIN clicks a ON a.user_id = CAST(i.user_id AS VARCHAR)
LEFT JOIN bought b ON b.user_id = i.user_id

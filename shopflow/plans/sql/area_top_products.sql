-- area_top_products: three most clicked products per area, ties by product id
WITH counted AS (
  SELECT ci.area, v.click_product_id AS product_id, count(*) AS clicks
  FROM user_visit_info v JOIN city_info ci ON v.city_id = ci.city_id
  WHERE v.click_product_id IS NOT NULL AND v.click_product_id <> -1
  GROUP BY ci.area, v.click_product_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY area ORDER BY clicks DESC, product_id) AS rank FROM counted
)
SELECT r.area, CAST(r.rank AS BIGINT) AS rank, r.product_id, p.product_name,
       CASE WHEN json_valid(p.extend_info) THEN json_extract_string(p.extend_info, '$.channel') END AS channel,
       r.clicks
FROM ranked r LEFT JOIN product_info p ON r.product_id = p.product_id
WHERE r.rank <= 3

WITH i AS (SELECT DISTINCT purchase_id, unnest(product_ids) AS product FROM purchases WHERE kind = 'order'),
b AS (SELECT * FROM i WHERE product IS NOT NULL),
c AS (SELECT product, count(*) AS n FROM b GROUP BY product),
p AS (SELECT x.product AS product_a, y.product AS product_b, count(*) AS baskets
      FROM b x JOIN b y ON x.purchase_id = y.purchase_id AND x.product < y.product GROUP BY ALL HAVING count(*) >= 5),
t AS (SELECT count(DISTINCT purchase_id) AS n FROM b)
SELECT product_a, product_b, baskets, baskets / ca.n AS confidence_ab, baskets / cb.n AS confidence_ba, baskets * t.n / (ca.n * cb.n) AS lift
FROM p JOIN c ca ON ca.product = product_a JOIN c cb ON cb.product = product_b CROSS JOIN t
WHERE baskets * t.n > ca.n * cb.n

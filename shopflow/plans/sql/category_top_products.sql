WITH i AS (SELECT kind, unnest(category_ids) AS category_id, unnest(product_ids) AS product_id FROM purchases WHERE kind IN ('order', 'pay')),
c AS (SELECT kind, category_id, product_id, count(*) AS pieces FROM i WHERE category_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY kind, category_id ORDER BY pieces DESC, product_id) AS BIGINT) AS rank FROM c)
SELECT kind, category_id, rank, product_id, product_name, pieces FROM r LEFT JOIN product_info USING (product_id) WHERE rank <= 10

-- shared: one row per (visit row, category) in the category report (click > pay > order)
SELECT * FROM (
  SELECT {by} kind, unnest(ids) AS category_id FROM (
    SELECT {by}
      CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
           WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> '' THEN 'pay'
           WHEN order_category_ids IS NOT NULL AND order_category_ids <> '' THEN 'order' END AS kind,
      CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN [click_category_id]
           WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> '' THEN {pay_ids}
           WHEN order_category_ids IS NOT NULL AND order_category_ids <> '' THEN {order_ids} END AS ids
    FROM {src}
  )
) WHERE category_id IS NOT NULL

-- shared: one row per (visit row, category) touched in the top-sessions report (click > order > pay)
SELECT * FROM (
  SELECT {by} session_id, unnest(ids) AS category_id FROM (
    SELECT {by} session_id,
      CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN [click_category_id]
           WHEN order_category_ids IS NOT NULL AND order_category_ids <> '' THEN {order_ids}
           WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> '' THEN {pay_ids} END AS ids
    FROM {src}
  )
) WHERE category_id IS NOT NULL

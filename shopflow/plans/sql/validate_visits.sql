WITH v AS ({strict_visits}),
f AS (
  SELECT
    stime IS NULL AS bad_action_time,
    date IS NULL AS null_date,
    coalesce(sdate IS NOT NULL AND stime IS NOT NULL AND sdate <> CAST(stime AS DATE), false) AS date_mismatch,
    NOT EXISTS (SELECT 1 FROM user_info u WHERE u.user_id = v.user_id) AS unknown_user,
    NOT EXISTS (SELECT 1 FROM city_info c WHERE c.city_id = v.city_id) AS unknown_city,
    coalesce(len(list_filter(list_transform(string_split(order_category_ids, ','), lambda p: trim(p, ' ')), lambda p: p <> '' AND NOT regexp_full_match(p, '[0-9]+'))) > 0, false)
    OR coalesce(len(list_filter(list_transform(string_split(order_product_ids, ','), lambda p: trim(p, ' ')), lambda p: p <> '' AND NOT regexp_full_match(p, '[0-9]+'))) > 0, false)
    OR coalesce(len(list_filter(list_transform(string_split(pay_category_ids, ','), lambda p: trim(p, ' ')), lambda p: p <> '' AND NOT regexp_full_match(p, '[0-9]+'))) > 0, false)
    OR coalesce(len(list_filter(list_transform(string_split(pay_product_ids, ','), lambda p: trim(p, ' ')), lambda p: p <> '' AND NOT regexp_full_match(p, '[0-9]+'))) > 0, false)
      AS bad_list_piece,
    (CASE WHEN search_keyword IS NOT NULL THEN 1 ELSE 0 END
     + CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 1 ELSE 0 END
     + CASE WHEN order_category_ids IS NOT NULL AND order_category_ids <> '' THEN 1 ELSE 0 END
     + CASE WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> '' THEN 1 ELSE 0 END) AS signals
  FROM v
)
SELECT 'bad_action_time' AS issue, count(*) FILTER (WHERE bad_action_time) AS rows FROM f
UNION ALL SELECT 'null_date', count(*) FILTER (WHERE null_date) FROM f
UNION ALL SELECT 'date_mismatch', count(*) FILTER (WHERE date_mismatch) FROM f
UNION ALL SELECT 'unknown_user', count(*) FILTER (WHERE unknown_user) FROM f
UNION ALL SELECT 'unknown_city', count(*) FILTER (WHERE unknown_city) FROM f
UNION ALL SELECT 'bad_list_piece', count(*) FILTER (WHERE bad_list_piece) FROM f
UNION ALL SELECT 'no_action', count(*) FILTER (WHERE signals = 0) FROM f
UNION ALL SELECT 'multi_action', count(*) FILTER (WHERE signals >= 2) FROM f
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM user_visit_info) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_visit_info))

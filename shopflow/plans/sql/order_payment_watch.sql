WITH o AS (SELECT order_id, min(action_ts) FILTER (WHERE kind = 'order') AS ordered_at, min(action_ts) FILTER (WHERE kind = 'pay') AS paid_at,
                  count(*) FILTER (WHERE kind = 'pay') AS payments
           FROM purchases WHERE order_id IS NOT NULL AND kind IN ('order', 'pay') GROUP BY order_id)
SELECT order_id, CASE WHEN ordered_at IS NULL THEN 'no_order' WHEN paid_at IS NULL THEN 'unpaid'
                      WHEN paid_at <= ordered_at + INTERVAL 15 MINUTES THEN 'paid' ELSE 'late' END AS status, ordered_at, paid_at, payments
FROM o

-- of an order's payments the earliest counts
WITH rows AS (SELECT *, CAST(action_ts AT TIME ZONE 'UTC' AS DATE) AS day, coalesce(amount_cents, 0) AS amount
              FROM purchases WHERE kind IN ('order', 'pay')),
paid AS (SELECT *, order_id IS NULL OR row_number() OVER (PARTITION BY order_id ORDER BY action_ts, purchase_id) = 1 AS counts
         FROM rows WHERE kind = 'pay'),
first_days AS (SELECT user_id, min(day) AS first_day FROM paid WHERE counts GROUP BY user_id),
sums AS (
  SELECT r.day,
    count(*) FILTER (r.kind = 'order') AS orders,
    count(*) FILTER (p.counts) AS payments,
    CAST(coalesce(sum(p.amount) FILTER (p.counts), 0) AS BIGINT) AS revenue_cents,
    CAST(coalesce(sum(p.amount) FILTER (NOT p.counts), 0) AS BIGINT) AS repaid_cents,
    count(DISTINCT p.user_id) FILTER (p.counts) AS buyers,
    count(DISTINCT p.user_id) FILTER (p.counts AND f.first_day = r.day) AS new_buyers
  FROM rows r LEFT JOIN paid p USING (purchase_id) LEFT JOIN first_days f ON f.user_id = p.user_id
  GROUP BY r.day)
SELECT s.*, s.revenue_cents / nullif(w.revenue_cents, 0) AS week_ratio
FROM sums s LEFT JOIN sums w ON w.day = s.day - 7

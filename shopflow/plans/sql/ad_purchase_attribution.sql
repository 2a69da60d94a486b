WITH c AS ({ad_clicks}),
p AS (SELECT purchase_id, amount_cents,
             (SELECT arg_max(c.ad_id, (c.ts, c.log_id)) FROM c WHERE c.user_id = CAST(b.user_id AS VARCHAR)
              AND c.ts BETWEEN CAST(b.action_ts AS TIMESTAMP) - INTERVAL 7 DAYS AND CAST(b.action_ts AS TIMESTAMP)) AS ad_id
      FROM purchases b WHERE kind = 'pay'),
n AS (SELECT ad_id, count(*) AS clicks FROM c GROUP BY ad_id UNION ALL SELECT NULL, 0)
SELECT n.ad_id, n.clicks, count(p.purchase_id) AS payments, CAST(coalesce(sum(p.amount_cents), 0) AS BIGINT) AS amount_cents
FROM n LEFT JOIN p ON n.ad_id IS NOT DISTINCT FROM p.ad_id GROUP BY n.ad_id, n.clicks

WITH u AS (SELECT user_id, max(action_ts) AS last_paid, count(*) AS payments, CAST(coalesce(sum(amount_cents), 0) AS BIGINT) AS amount_cents
           FROM purchases WHERE kind = 'pay' GROUP BY user_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_paid) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY payments) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY amount_cents) - 1) // count(*) OVER () AS INT) AS amount_score
FROM u

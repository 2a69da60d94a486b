SELECT session_id, min(user_id) AS user_id,
       CAST(coalesce(max(epoch_ms(stime)) - min(epoch_ms(stime)), 0) AS BIGINT) AS duration_ms,
       count(*) AS steps
FROM ({strict_visits}) GROUP BY session_id

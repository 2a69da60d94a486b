WITH m AS (SELECT ad_id, date_trunc('minute', ts) AS minute, count(*) AS clicks FROM ({ad_clicks}) GROUP BY ALL),
t AS (SELECT * FROM m
      WHERE minute BETWEEN (SELECT max(minute) FROM m) - INTERVAL 59 MINUTE AND (SELECT max(minute) FROM m))
SELECT ad_id,
       '[' || string_agg(CAST(json_object(strftime(minute, '%H:%M'), clicks) AS VARCHAR), ',' ORDER BY minute) || ']' AS payload
FROM t GROUP BY ad_id

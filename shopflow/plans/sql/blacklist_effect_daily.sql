WITH c AS (SELECT day, count(*) AS clicks FROM ({ad_clicks}) GROUP BY day),
a AS (SELECT day, count(*) AS admitted FROM ({admitted}) GROUP BY day)
SELECT c.day, c.clicks, coalesce(a.admitted, 0) AS admitted, c.clicks - coalesce(a.admitted, 0) AS dropped
FROM c LEFT JOIN a USING (day)

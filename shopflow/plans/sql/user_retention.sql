WITH u AS (SELECT DISTINCT sdate AS day, user_id FROM ({strict_visits}) WHERE sdate IS NOT NULL),
c AS (SELECT user_id, day, min(day) OVER (PARTITION BY user_id) AS cohort_day FROM u)
SELECT cohort_day, CAST(day - cohort_day AS INT) AS day_offset, count(*) AS users,
       count(*) / (SELECT count(DISTINCT user_id) FROM c AS x WHERE x.cohort_day = c.cohort_day) AS share
FROM c GROUP BY cohort_day, day

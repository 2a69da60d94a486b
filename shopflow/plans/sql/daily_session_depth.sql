-- daily_session_depth: sessions per valid visit day by distinct pages viewed that day
WITH per_session AS (
  SELECT sdate AS day, session_id, count(DISTINCT page_id) AS pages
  FROM ({strict_visits}) WHERE sdate IS NOT NULL GROUP BY sdate, session_id
), counted AS (
  SELECT day, pages, count(*) AS sessions FROM per_session GROUP BY day, pages
)
SELECT day, CAST(pages AS BIGINT) AS pages, sessions, sessions / sum(sessions) OVER (PARTITION BY day) AS share
FROM counted

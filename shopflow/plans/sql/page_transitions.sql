-- page_transitions: consecutive action pairs per session, ordered by action time then page
WITH actions AS (
  SELECT session_id, epoch_ms(stime) AS ms, page_id FROM ({strict_visits}) WHERE stime IS NOT NULL
), ordered AS (
  SELECT lag(page_id) OVER (PARTITION BY session_id ORDER BY ms, page_id) AS from_page,
         row_number() OVER (PARTITION BY session_id ORDER BY ms, page_id) AS pos,
         page_id AS to_page
  FROM actions
), counted AS (
  SELECT from_page, to_page, count(*) AS transitions FROM ordered WHERE pos > 1 GROUP BY from_page, to_page
), per_page AS (
  SELECT page_id AS from_page, count(*) AS from_visits FROM actions GROUP BY page_id
)
SELECT c.from_page, c.to_page, c.transitions, p.from_visits, c.transitions / p.from_visits AS rate
FROM counted c JOIN per_page p ON c.from_page = p.from_page

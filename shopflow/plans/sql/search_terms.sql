WITH v AS (SELECT *, row_number() OVER () AS row FROM ({strict_visits})),
s AS (SELECT row, session_id, stime, trim(regexp_replace(lower(search_keyword), '[ \t\n\x0B\f\r]+', ' ', 'g')) AS term FROM v WHERE search_keyword IS NOT NULL),
f AS (SELECT DISTINCT s.row FROM s JOIN v USING (session_id)
      WHERE v.click_category_id <> -1 AND v.stime BETWEEN s.stime + INTERVAL 1 SECOND AND s.stime + INTERVAL 300 SECONDS)
SELECT term, count(*) AS searches, count(DISTINCT session_id) AS sessions, count(f.row) AS followed, count(f.row) / count(*) AS click_rate
FROM s LEFT JOIN f USING (row) WHERE term <> '' GROUP BY term

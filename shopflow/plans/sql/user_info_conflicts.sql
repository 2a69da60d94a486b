SELECT user_id, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM user_info d WHERE d.user_id = u.user_id)) AS versions
FROM user_info u GROUP BY user_id HAVING count(*) >= 2

WITH o AS (
  SELECT unnest(list_filter(string_split(value, chr(9)), lambda t: t <> '')) AS token FROM token_lines
), n AS (SELECT token, count(*) AS n FROM o GROUP BY token)
SELECT coalesce(n.token, s.token) AS token, CAST(coalesce(s.initial_count, 0) + coalesce(n.n, 0) AS BIGINT) AS total
FROM n FULL OUTER JOIN token_seeds s ON s.token = n.token

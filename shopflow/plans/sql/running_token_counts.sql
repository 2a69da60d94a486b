WITH o AS (
  SELECT line_id, arrival_ts, unnest(toks) AS token, CAST(generate_subscripts(toks, 1) AS INTEGER) AS position
  FROM (SELECT line_id, arrival_ts, list_filter(string_split(value, chr(9)), lambda t: t <> '') AS toks FROM token_lines)
)
SELECT o.line_id, o.position, o.token,
       coalesce(s.initial_count, 0) + row_number() OVER (PARTITION BY o.token ORDER BY o.arrival_ts, o.line_id, o.position) AS running_count
FROM o LEFT JOIN token_seeds s ON s.token = o.token

-- shared: accepted ad-log messages as clicks
SELECT log_id, arrival_ts,
       epoch_ms(TRY_CAST(parts[1] AS BIGINT)) AS ts,
       CAST(epoch_ms(TRY_CAST(parts[1] AS BIGINT)) AS DATE) AS day,
       parts[2] AS area, parts[3] AS city, parts[4] AS user_id, parts[5] AS ad_id,
       TRY_CAST(parts[1] AS BIGINT) AS ms
FROM (SELECT log_id, arrival_ts, string_split(value, ' ') AS parts FROM ad_log)
WHERE len(parts) >= 5
  AND regexp_full_match(parts[1], '[0-9]{1,15}')
  AND TRY_CAST(parts[1] AS BIGINT) <= 253402300799999

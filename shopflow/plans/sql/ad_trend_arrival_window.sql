WITH s AS (
  SELECT CAST(floor(epoch_ms(arrival_ts) / 20000) AS BIGINT) AS slot, ad_id, strftime(ts, '%H:%M') AS minute_label
  FROM ({admitted})
)
SELECT epoch_ms(k * 20000) AS window_end, ad_id, minute_label, count(*) AS clicks
FROM (SELECT unnest(range(slot + 1, slot + 181)) AS k, ad_id, minute_label FROM s)
GROUP BY ALL

SELECT day, area,
       '[' || string_agg(CAST(json_object(ad_id, clicks) AS VARCHAR), ',' ORDER BY rank) || ']' AS payload
FROM (
  SELECT day, area, ad_id, clicks,
         row_number() OVER (PARTITION BY day, area ORDER BY clicks DESC, ad_id ASC) AS rank
  FROM (SELECT day, area, ad_id, count(*) AS clicks FROM ({admitted}) GROUP BY day, area, ad_id)
) WHERE rank <= 3
GROUP BY day, area

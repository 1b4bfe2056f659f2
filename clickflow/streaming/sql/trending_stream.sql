WITH events AS (
    SELECT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
      AND server_timestamp - client_timestamp <= 300000
), minutes AS (
    SELECT payload['sku'] AS product_id,
           client_timestamp - (client_timestamp % 60000 + 60000) % 60000 AS window_start,
           count(*) AS views
    FROM events
    WHERE event_type = 'page_view' AND payload['sku'] IS NOT NULL
    GROUP BY 1, 2
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY views DESC, product_id)::INT AS place,
       product_id, views
FROM minutes
QUALIFY place <= 3

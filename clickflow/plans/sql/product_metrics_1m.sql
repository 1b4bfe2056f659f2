WITH events AS (
    SELECT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
)
SELECT payload['sku'] AS product_id,
       client_timestamp - (client_timestamp % 60000 + 60000) % 60000 AS window_start,
       window_start + 60000 AS window_end,
       count(*) FILTER (event_type = 'page_view') AS page_views_count,
       count(*) FILTER (event_type = 'add_to_cart') AS adds_to_cart_count,
       count(*) FILTER (event_type = 'checkout') AS purchases_count
FROM events
GROUP BY 1, 2

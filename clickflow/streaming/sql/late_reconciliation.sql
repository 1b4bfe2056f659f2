WITH events AS (
    SELECT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
)
SELECT payload['sku'] AS product_id,
       client_timestamp - (client_timestamp % 60000 + 60000) % 60000 AS window_start,
       count(*) FILTER (event_type = 'page_view') AS page_views_count,
       count(*) FILTER (event_type = 'add_to_cart') AS adds_to_cart_count,
       count(*) FILTER (event_type = 'checkout') AS purchases_count,
       count(*) FILTER (server_timestamp - client_timestamp > 300000) AS late_rows,
       CASE WHEN late_rows = 0 THEN 'unchanged' WHEN late_rows = count(*) THEN 'inserted' ELSE 'updated' END AS outcome
FROM events
GROUP BY 1, 2

WITH events AS (
    SELECT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
)
SELECT event_id, user_id, event_type, client_timestamp,
       payload['sku'] AS product_id,
       server_timestamp - client_timestamp AS delay_ms,
       client_timestamp - (client_timestamp % 60000 + 60000) % 60000 AS window_start
FROM events
WHERE server_timestamp - client_timestamp > 300000

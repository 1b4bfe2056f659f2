WITH events AS (
    SELECT DISTINCT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
      AND server_timestamp - client_timestamp <= 300000
), additions AS (
    SELECT *, payload['sku'] AS sku FROM events WHERE event_type = 'add_to_cart'
), views AS (
    SELECT *, payload['sku'] AS sku FROM events WHERE event_type = 'page_view'
)
SELECT additions.event_id, additions.session_id, additions.sku AS product_id,
       views.event_id AS view_event_id,
       additions.client_timestamp - views.client_timestamp AS wait_ms
FROM additions
LEFT JOIN views
       ON views.session_id = additions.session_id
      AND views.sku = additions.sku
      AND views.client_timestamp BETWEEN additions.client_timestamp - 1800000 AND additions.client_timestamp
WHERE additions.sku IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY additions.event_id ORDER BY views.client_timestamp DESC, views.event_id DESC) = 1

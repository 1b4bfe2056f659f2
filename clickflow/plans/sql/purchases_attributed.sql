WITH events AS (
    SELECT DISTINCT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
), steps AS (
    SELECT *, payload['sku'] AS sku, payload['category'] AS category, row_number() OVER timeline AS step,
           last_value(payload['sku'] IGNORE NULLS) OVER (timeline ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_sku
    FROM events
    WINDOW timeline AS (PARTITION BY session_id ORDER BY client_timestamp, event_id)
), credited AS (
    SELECT checkout.event_id, checkout.client_timestamp, checkout.last_sku AS product_id,
           arg_max(earlier.category, earlier.step) AS category_id
    FROM steps AS checkout
    LEFT JOIN steps AS earlier
           ON earlier.session_id = checkout.session_id AND earlier.sku = checkout.last_sku AND earlier.step < checkout.step
    WHERE checkout.event_type = 'checkout'
    GROUP BY 1, 2, 3
)
SELECT product_id, category_id,
       client_timestamp - (client_timestamp % 60000 + 60000) % 60000 AS window_start,
       count(*) AS purchases_count
FROM credited
GROUP BY 1, 2, 3

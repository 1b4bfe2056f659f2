WITH events AS (
    SELECT DISTINCT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
), additions AS (
    SELECT *, payload['sku'] AS sku, try_cast(payload['quantity'] AS INT) AS quantity
    FROM events
    WHERE event_type = 'add_to_cart' AND payload['sku'] IS NOT NULL
      AND regexp_full_match(payload['quantity'], '[0-9]{1,4}')
), demand AS (
    SELECT *, sum(quantity) OVER arrivals AS so_far, row_number() OVER arrivals AS step
    FROM additions
    WINDOW arrivals AS (PARTITION BY sku ORDER BY server_timestamp, event_id)
)
SELECT sku, coalesce(sum(quantity), 0)::BIGINT AS units,
       arg_min(event_id, step) FILTER (so_far >= opening_stock) AS sellout_event_id,
       min(server_timestamp) FILTER (so_far >= opening_stock) AS sellout_ms,
       coalesce(max(step) - min(step) FILTER (so_far >= opening_stock), 0) AS adds_after
FROM product_catalog LEFT JOIN demand USING (sku)
GROUP BY 1

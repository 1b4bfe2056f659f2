WITH events AS (
    SELECT DISTINCT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
), additions AS (
    SELECT *, payload['sku'] AS sku, try_cast(payload['quantity'] AS INT) AS quantity
    FROM events
    WHERE event_type = 'add_to_cart' AND payload['sku'] IS NOT NULL
      AND regexp_full_match(payload['quantity'], '[0-9]{1,4}')
), minutes AS (
    SELECT sku, client_timestamp - (client_timestamp % 60000 + 60000) % 60000 AS window_start, sum(quantity)::BIGINT AS units
    FROM additions
    GROUP BY 1, 2
)
SELECT sku AS product_id, window_start, units,
       sum(units) OVER (PARTITION BY sku ORDER BY window_start)::BIGINT AS units_so_far,
       opening_stock - units_so_far AS stock_left
FROM minutes LEFT JOIN product_catalog USING (sku)

WITH events AS (
    SELECT DISTINCT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
), steps AS (
    SELECT *, payload['sku'] AS sku,
           first_value(CASE WHEN event_type = 'checkout' THEN event_id END IGNORE NULLS) OVER later AS bought_by,
           CASE WHEN regexp_full_match(payload['quantity'], '[0-9]{1,4}')
                THEN try_cast(payload['quantity'] AS INT) END AS quantity,
           CASE WHEN regexp_full_match(payload['price'], '[0-9]{1,9}([.][0-9]{1,2})?')
                THEN try_cast(payload['price'] AS DECIMAL(18, 2)) END AS price
    FROM events
    WHERE event_type IN ('add_to_cart', 'checkout')
    WINDOW later AS (PARTITION BY session_id ORDER BY client_timestamp, event_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT sku AS product_id, count(*) AS lines_added, count(bought_by) AS lines_bought,
       count(DISTINCT bought_by) AS baskets,
       coalesce(sum(quantity) FILTER (bought_by IS NOT NULL AND price IS NOT NULL), 0)::BIGINT AS units,
       coalesce(sum(quantity * price) FILTER (bought_by IS NOT NULL), 0)::DECIMAL(18, 2) AS revenue
FROM steps
WHERE event_type = 'add_to_cart' AND sku IS NOT NULL
GROUP BY 1

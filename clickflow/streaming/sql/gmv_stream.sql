WITH events AS (
    SELECT DISTINCT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
      AND server_timestamp - client_timestamp <= 300000
), checkouts AS (
    SELECT client_timestamp - (client_timestamp % 60000 + 60000) % 60000 AS window_start,
           CASE WHEN regexp_full_match(payload['cart_value'], '[0-9]{1,9}([.][0-9]{1,2})?')
                THEN try_cast(payload['cart_value'] AS DECIMAL(18, 2)) END AS cart_value
    FROM events
    WHERE event_type = 'checkout'
)
SELECT window_start, count(*) AS checkouts, count(*) - count(cart_value) AS unpriced,
       coalesce(sum(cart_value), 0)::DECIMAL(18, 2) AS gmv
FROM checkouts
GROUP BY 1

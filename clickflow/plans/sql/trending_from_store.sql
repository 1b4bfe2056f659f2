WITH earnings AS (
    SELECT client_timestamp - (client_timestamp % 300000 + 300000) % 300000 AS slot,
           if(event_type = 'checkout', last_value(payload['sku'] IGNORE NULLS) OVER timeline, payload['sku']) AS product_id,
           CASE event_type WHEN 'page_view' THEN 1 WHEN 'add_to_cart' THEN 3 WHEN 'checkout' THEN 5 END AS earned
    FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
      AND server_timestamp - client_timestamp <= 300000
    WINDOW timeline AS (PARTITION BY session_id ORDER BY client_timestamp, event_id)
), weights AS (
    SELECT slot + step * 300000 AS as_of_ms, product_id, sum(earned)::BIGINT AS weight
    FROM (SELECT *, unnest(range(1, 13)) AS step FROM earnings WHERE product_id IS NOT NULL AND earned > 0)
    GROUP BY ALL
)
SELECT as_of_ms, row_number() OVER ranking::INT AS place, product_id, weight,
       (weight * 2000 + first(weight) OVER ranking) // (2 * first(weight) OVER ranking) / 10 AS score,
       category_id AS category
FROM weights LEFT JOIN product_catalog ON sku = product_id
WINDOW ranking AS (PARTITION BY as_of_ms ORDER BY weight DESC, product_id)
QUALIFY place <= 3

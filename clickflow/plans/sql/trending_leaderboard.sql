WITH events AS (
    SELECT DISTINCT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
), steps AS (
    SELECT *, payload['sku'] AS sku, payload['category'] AS category, row_number() OVER timeline AS step,
           last_value(payload['sku'] IGNORE NULLS) OVER (timeline ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_sku
    FROM events
    WINDOW timeline AS (PARTITION BY session_id ORDER BY client_timestamp, event_id)
), weights AS (
    SELECT CASE WHEN event_type = 'checkout' THEN last_sku ELSE sku END AS product_id,
           sum(CASE event_type WHEN 'page_view' THEN 1 WHEN 'add_to_cart' THEN 3 WHEN 'checkout' THEN 5 END)::BIGINT AS weight
    FROM steps
    GROUP BY 1
    HAVING product_id IS NOT NULL AND weight > 0
)
SELECT row_number() OVER (ORDER BY weight DESC, product_id)::INT AS place, product_id, weight,
       floor(1000 * weight / max(weight) OVER () + 0.5) / 10 AS score,
       category_id AS category
FROM weights LEFT JOIN product_catalog ON sku = product_id
QUALIFY place <= 3

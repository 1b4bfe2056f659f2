WITH events AS (
    SELECT DISTINCT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
), traffic AS (
    SELECT events.*, coalesce(category_id, 'unknown') AS category_id,
           client_timestamp - (client_timestamp % 86400000 + 86400000) % 86400000 AS day_start
    FROM events LEFT JOIN product_catalog ON sku = payload['sku']
    WHERE event_type IN ('page_view', 'add_to_cart') AND payload['sku'] IS NOT NULL
)
SELECT CASE WHEN day_start IS NULL AND category_id IS NULL THEN 'total'
            WHEN day_start IS NULL THEN 'category'
            WHEN category_id IS NULL THEN 'day'
            ELSE 'day_category' END AS grain,
       day_start, category_id,
       count(*) FILTER (event_type = 'page_view') AS views,
       count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
       count(DISTINCT user_id) AS users,
       count(DISTINCT session_id) AS sessions
FROM traffic
GROUP BY CUBE (day_start, category_id)
HAVING count(*) > 0

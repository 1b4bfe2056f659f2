WITH events AS (
    SELECT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
), views AS (
    SELECT session_id, payload['sku'] AS sku, count(*) OVER (PARTITION BY sku) AS sessions
    FROM events
    WHERE event_type = 'page_view' AND payload['sku'] IS NOT NULL
    GROUP BY 1, 2
)
SELECT one.sku AS product_id,
       row_number() OVER (PARTITION BY one.sku ORDER BY count(*) DESC, other.sku)::INT AS place,
       other.sku AS other_product_id,
       count(*) AS shared_sessions,
       count(*) / sqrt(max(one.sessions * other.sessions)) AS similarity
FROM views AS one JOIN views AS other ON one.session_id = other.session_id AND one.sku <> other.sku
GROUP BY one.sku, other.sku
HAVING count(*) >= 2
QUALIFY place <= 5

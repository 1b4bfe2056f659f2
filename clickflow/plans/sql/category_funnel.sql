WITH events AS (
    SELECT DISTINCT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
), steps AS (
    SELECT *, last_value(payload['category'] IGNORE NULLS) OVER timeline AS category_id, row_number() OVER timeline AS step
    FROM events
    WINDOW timeline AS (PARTITION BY session_id ORDER BY client_timestamp, event_id)
), views AS (
    SELECT session_id, category_id, min(steps.step) AS step
    FROM steps
    WHERE event_type = 'page_view' AND category_id IS NOT NULL
    GROUP BY 1, 2
), carts AS (
    SELECT session_id, category_id, min(steps.step) AS step
    FROM steps JOIN views USING (session_id, category_id)
    WHERE event_type = 'add_to_cart' AND steps.step > views.step
    GROUP BY 1, 2
), purchases AS (
    SELECT session_id, category_id, min(steps.step) AS step
    FROM steps JOIN carts USING (session_id, category_id)
    WHERE event_type = 'checkout' AND steps.step > carts.step
    GROUP BY 1, 2
)
SELECT category_id, count(*) AS viewed, count(carts.step) AS carted, count(purchases.step) AS purchased,
       carted / viewed AS cart_rate, purchased / nullif(carted, 0) AS purchase_rate
FROM views
LEFT JOIN carts USING (session_id, category_id)
LEFT JOIN purchases USING (session_id, category_id)
GROUP BY 1

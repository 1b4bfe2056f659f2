WITH events AS (
    SELECT DISTINCT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
      AND server_timestamp - client_timestamp <= 300000
), steps AS (
    SELECT *, row_number() OVER timeline AS step,
           lag(event_type) OVER timeline = 'add_to_cart'
               AND client_timestamp - lag(client_timestamp) OVER timeline < 1800000 AS continues,
           min(client_timestamp) FILTER (event_type = 'checkout')
               OVER (timeline ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_checkout_ts
    FROM events
    WHERE event_type IN ('add_to_cart', 'checkout')
    WINDOW timeline AS (PARTITION BY session_id ORDER BY client_timestamp, event_id)
), streaks AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY session_id ORDER BY step) AS streak
    FROM steps
    WHERE event_type = 'add_to_cart'
)
SELECT event_id, session_id, user_id, payload['sku'] AS last_sku,
       count(*) OVER whole AS cart_lines, client_timestamp + 1800000 AS due_ms
FROM streaks
WINDOW whole AS (PARTITION BY session_id, streak)
QUALIFY step = max(step) OVER whole AND coalesce(next_checkout_ts - client_timestamp >= 1800000, true)

WITH events AS (
    SELECT DISTINCT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
), checkouts AS (
    SELECT *, payload['cart_value'] AS cart_value,
           coalesce(lag(payload['cart_value']) OVER timeline = payload['cart_value']
                    AND client_timestamp - lag(client_timestamp) OVER timeline <= 60000, false) AS is_repeat
    FROM events
    WHERE event_type = 'checkout'
    WINDOW timeline AS (PARTITION BY session_id ORDER BY client_timestamp, event_id)
)
SELECT event_id, session_id, cart_value, is_repeat,
       last_value(CASE WHEN NOT is_repeat THEN event_id END IGNORE NULLS) OVER timeline AS original_event_id
FROM checkouts
WINDOW timeline AS (PARTITION BY session_id ORDER BY client_timestamp, event_id)

WITH events AS (
    SELECT DISTINCT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
      AND server_timestamp - client_timestamp <= 300000
), signals AS (
    SELECT event_id, session_id, user_id, client_timestamp + 1800000 AS due_ms
    FROM events
    WHERE event_type IN ('add_to_cart', 'checkout')
    WINDOW timeline AS (PARTITION BY session_id ORDER BY client_timestamp, event_id)
    QUALIFY event_type = 'add_to_cart' AND coalesce(lead(client_timestamp) OVER timeline >= due_ms, true)
), candidates AS (
    SELECT signals.event_id, checkout.event_id AS checkout_event_id, client_timestamp - due_ms AS wait_ms
    FROM signals JOIN events checkout
      ON signals.session_id = checkout.session_id
      OR signals.user_id = checkout.user_id AND signals.user_id NOT IN ('usr_guest', '')
    WHERE event_type = 'checkout' AND client_timestamp BETWEEN due_ms AND due_ms + 86400000
    QUALIFY row_number() OVER (PARTITION BY signals.event_id ORDER BY client_timestamp, checkout.event_id) = 1
)
SELECT event_id, user_id, due_ms, checkout_event_id, wait_ms
FROM signals LEFT JOIN candidates USING (event_id)

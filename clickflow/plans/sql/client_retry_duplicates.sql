WITH events AS (
    SELECT DISTINCT * FROM shop_events
)
SELECT event_id, user_id,
       first_value(event_id) OVER posts AS original_event_id,
       server_timestamp - first_value(server_timestamp) OVER posts AS delay_ms
FROM events
WINDOW posts AS (
    PARTITION BY user_id, session_id, event_type, client_timestamp, page_url, coalesce(list_sort(map_entries(payload)), [])
    ORDER BY server_timestamp, event_id
)
QUALIFY row_number() OVER posts > 1

WITH events AS (
    SELECT DISTINCT * FROM shop_events
)
SELECT event_id, user_id, row_number() OVER arrivals AS user_seq,
       coalesce(max(client_timestamp) OVER (arrivals ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                > client_timestamp, false) AS out_of_order
FROM events
WINDOW arrivals AS (PARTITION BY user_id ORDER BY server_timestamp, event_id)

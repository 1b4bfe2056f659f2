WITH events AS (
    SELECT DISTINCT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
), gaps AS (
    SELECT *, client_timestamp - lag(client_timestamp) OVER timeline AS gap, row_number() OVER timeline AS step
    FROM events
    WINDOW timeline AS (PARTITION BY user_id ORDER BY client_timestamp, event_id)
), runs AS (
    SELECT *, count(*) FILTER (gap >= 1800000) OVER (PARTITION BY user_id ORDER BY step) AS run
    FROM gaps
), stored_starts AS (
    SELECT event_id FROM events
    WHERE server_timestamp - client_timestamp <= 300000
    WINDOW timeline AS (PARTITION BY user_id ORDER BY client_timestamp, event_id)
    QUALIFY coalesce(client_timestamp - lag(client_timestamp) OVER timeline >= 1800000, true)
)
SELECT user_id, min(client_timestamp) AS session_start_ts, max(client_timestamp) AS session_end_ts,
       count(*) AS event_count,
       bool_or(event_type = 'checkout') AS is_purchased,
       count(*) FILTER (server_timestamp - client_timestamp > 300000) AS late_events,
       count(stored_starts.event_id) AS stored_sessions
FROM runs LEFT JOIN stored_starts ON runs.event_id = stored_starts.event_id
GROUP BY user_id, run

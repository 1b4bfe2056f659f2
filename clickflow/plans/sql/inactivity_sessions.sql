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
)
SELECT user_id,
       min(client_timestamp) AS session_start_ts,
       arg_min(session_id, step) AS session_id,
       ((max(client_timestamp) - min(client_timestamp)) // 1000)::INT AS session_duration_sec,
       count(*)::INT AS event_count,
       bool_or(event_type = 'checkout') AS is_purchased
FROM runs
GROUP BY user_id, run

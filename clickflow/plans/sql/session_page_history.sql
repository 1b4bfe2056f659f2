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
), started AS (
    SELECT *, min(client_timestamp) OVER (PARTITION BY user_id, run) AS session_start_ts FROM runs
)
SELECT event_id, user_id, session_start_ts, row_number() OVER pages AS step_no, page_url,
       lead(client_timestamp) OVER pages - client_timestamp AS dwell_ms
FROM started
WHERE page_url IS NOT NULL
WINDOW pages AS (PARTITION BY user_id, run ORDER BY step)

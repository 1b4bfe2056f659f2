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
), sessions AS (
    SELECT user_id, min(client_timestamp) AS first_ts, max(client_timestamp) AS last_ts,
           count(*) AS event_count, bool_or(event_type = 'checkout') AS is_purchased
    FROM runs
    GROUP BY user_id, run
), minutes AS (
    SELECT *, unnest(range(first_ts - (first_ts % 60000 + 60000) % 60000, last_ts + 1800000, 60000)) AS window_start
    FROM sessions
)
SELECT window_start, count(*) AS open_sessions,
       count(*) FILTER (first_ts >= window_start) AS opened,
       count(*) FILTER (last_ts + 1799999 < window_start + 60000) AS closed
FROM minutes
GROUP BY 1

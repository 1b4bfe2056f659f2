WITH events AS (
    SELECT DISTINCT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
      AND server_timestamp - client_timestamp <= 300000
), gaps AS (
    SELECT *, client_timestamp - lag(client_timestamp) OVER timeline AS gap, row_number() OVER timeline AS step
    FROM events
    WINDOW timeline AS (PARTITION BY user_id ORDER BY client_timestamp, event_id)
), runs AS (
    SELECT *, count(*) FILTER (gap >= 1800000) OVER (PARTITION BY user_id ORDER BY step) AS run
    FROM gaps
)
SELECT user_id, min(client_timestamp) AS session_start_ts, max(client_timestamp) AS last_activity_ts,
       count(*) AS event_count,
       bool_or(event_type = 'checkout') AS is_purchased,
       arg_max(page_url, step) AS current_page,
       max(client_timestamp) + 1800000 > (SELECT max(server_timestamp) FROM shop_events) AS is_open
FROM runs
GROUP BY user_id, run
QUALIFY run = max(run) OVER (PARTITION BY user_id)

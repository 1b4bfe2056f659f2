WITH events AS (
    SELECT DISTINCT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
), gaps AS (
    SELECT *, client_timestamp - lag(client_timestamp) OVER timeline AS gap, row_number() OVER timeline AS step
    FROM events
    WINDOW timeline AS (PARTITION BY session_id ORDER BY client_timestamp, event_id)
), runs AS (
    SELECT *, count(*) FILTER (gap > 7200000) OVER (PARTITION BY session_id ORDER BY step) AS run
    FROM gaps
), last_run AS (
    SELECT * FROM runs
    QUALIFY run = max(run) OVER (PARTITION BY session_id)
), favourites AS (
    SELECT session_id, payload['category'] AS affinity_category, count(*) AS views
    FROM last_run
    WHERE event_type = 'page_view' AND payload['category'] IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY count(*) DESC, affinity_category) = 1
)
SELECT session_id, arg_max(user_id, step) AS user_id, count(*) AS event_count,
       bool_or(event_type = 'checkout') AS is_purchased,
       max(client_timestamp) AS last_activity_timestamp,
       affinity_category,
       max(client_timestamp) + 7200000 AS expires_at
FROM last_run LEFT JOIN favourites USING (session_id)
GROUP BY session_id, affinity_category
HAVING expires_at >= (SELECT max(server_timestamp) FROM shop_events)

WITH events AS (
    SELECT DISTINCT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
      AND server_timestamp - client_timestamp <= 300000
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
), steps AS (
    SELECT *, max(step) FILTER (event_type = 'checkout') OVER (PARTITION BY session_id) AS last_checkout
    FROM last_run
)
SELECT session_id,
       count(*) FILTER (event_type = 'search') AS searches,
       arg_max(payload['search_query'], step) FILTER (event_type = 'search') AS last_query,
       arg_max(payload['sku'], step) AS last_sku,
       count(*) FILTER (event_type = 'add_to_cart' AND step > coalesce(last_checkout, 0)) AS cart_lines,
       max(client_timestamp) + 7200000 AS expires_at
FROM steps
GROUP BY 1

WITH events AS (
    SELECT DISTINCT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
      AND server_timestamp - client_timestamp <= 300000
), steps AS (
    SELECT *, last_value(payload['category'] IGNORE NULLS) OVER timeline AS browsed,
           max(client_timestamp) FILTER (payload['category'] IS NOT NULL) OVER timeline AS browsed_ts
    FROM events
    WINDOW timeline AS (PARTITION BY session_id ORDER BY client_timestamp, event_id)
), credited AS (
    SELECT *, CASE WHEN event_type = 'page_view' THEN payload['category']
                   WHEN event_type = 'checkout' AND client_timestamp - browsed_ts < 1800000 THEN browsed END AS category_id
    FROM steps
)
SELECT category_id,
       client_timestamp - (client_timestamp % 3600000 + 3600000) % 3600000 AS window_start,
       window_start + 3600000 AS window_end,
       count(*) FILTER (event_type = 'page_view') AS page_views_count,
       count(*) FILTER (event_type = 'checkout') AS purchases_count
FROM credited
WHERE category_id IS NOT NULL
GROUP BY 1, 2

WITH events AS (
    SELECT DISTINCT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
)
SELECT server_timestamp - (server_timestamp % 3600000 + 3600000) % 3600000 AS window_start,
       count(*) AS event_count,
       quantile_cont(server_timestamp - client_timestamp, 0.5) AS p50_ms,
       quantile_cont(server_timestamp - client_timestamp, 0.95) AS p95_ms,
       quantile_cont(server_timestamp - client_timestamp, 0.99) AS p99_ms,
       count(*) FILTER (server_timestamp - client_timestamp >= 2500) AS over_target,
       count(*) FILTER (server_timestamp < client_timestamp) AS clock_ahead
FROM events
GROUP BY 1

WITH events AS (
    SELECT DISTINCT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
), limits AS (
    SELECT unnest([10000, 60000, 300000, 900000, 3600000])::BIGINT AS threshold_ms
)
SELECT threshold_ms,
       count(event_id) AS late_events,
       count(event_id) / nullif((SELECT count(*) FROM events), 0) AS late_share,
       count(DISTINCT session_id) AS sessions_hit,
       count(DISTINCT (payload['sku'], client_timestamp - (client_timestamp % 60000 + 60000) % 60000))
           FILTER (event_id IS NOT NULL) AS windows_hit
FROM limits LEFT JOIN events ON server_timestamp - client_timestamp > threshold_ms
GROUP BY 1

WITH events AS (
    SELECT DISTINCT * FROM shop_events
), minutes AS (
    SELECT user_id, client_timestamp - (client_timestamp % 60000 + 60000) % 60000 AS minute_start, count(*) AS n,
           count(*) FILTER (regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')) AS declared
    FROM events
    WHERE user_id NOT IN ('usr_guest', '')
    GROUP BY 1, 2
)
SELECT user_id, count(*) FILTER (n > 20) AS fast_minutes, min(minute_start) FILTER (n > 20) AS first_fast_minute,
       max(n) AS peak_events, sum(n)::BIGINT AS flagged_events, sum(declared)::BIGINT AS declared_events
FROM minutes
GROUP BY 1
HAVING max(n) > 20

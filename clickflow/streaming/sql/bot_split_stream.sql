WITH events AS (
    SELECT DISTINCT * FROM shop_events
)
SELECT event_id, user_id,
       CASE WHEN regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless') THEN 'agent'
            WHEN user_id NOT IN ('usr_guest', '') AND count(*) OVER arrival_minute > 20 THEN 'rate'
            ELSE 'human' END AS route
FROM events
WINDOW arrival_minute AS (PARTITION BY user_id, server_timestamp - (server_timestamp % 60000 + 60000) % 60000)

WITH events AS (
    SELECT DISTINCT event_id, session_id, client_timestamp, if(user_id IN ('usr_guest', ''), NULL, user_id) AS own
    FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
), steps AS (
    SELECT *, first_value(own IGNORE NULLS) OVER (timeline ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS later,
           last_value(own IGNORE NULLS) OVER timeline AS earlier
    FROM events
    WINDOW timeline AS (PARTITION BY session_id ORDER BY client_timestamp, event_id)
)
SELECT event_id, session_id, coalesce(later, earlier) AS resolved_user_id,
       CASE WHEN own IS NOT NULL THEN 'own' WHEN later IS NOT NULL THEN 'next'
            WHEN earlier IS NOT NULL THEN 'previous' ELSE 'none' END AS basis
FROM steps

WITH events AS (
    SELECT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
), listed AS (
    SELECT session_id, max(client_timestamp) AS activity_ts,
           row_number() OVER (ORDER BY max(client_timestamp) DESC, session_id) AS row_no
    FROM events
    GROUP BY 1
)
SELECT (row_no - 1) // 50 + 1 AS page_no, count(*)::INT AS sessions,
       arg_min(session_id, row_no) AS first_session_id, max(activity_ts) AS first_activity_ts,
       arg_max(session_id, row_no) AS cursor_session_id, min(activity_ts) AS cursor_activity_ts
FROM listed
GROUP BY 1

WITH events AS (
    SELECT DISTINCT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
      AND server_timestamp - client_timestamp <= 300000
), marked AS (
    SELECT *, client_timestamp - lag(client_timestamp) OVER (PARTITION BY user_id ORDER BY client_timestamp) AS pause
    FROM events
), numbered AS (
    SELECT *, count(*) FILTER (pause >= 1800000) OVER (PARTITION BY user_id ORDER BY client_timestamp) + 1 AS session_no
    FROM marked
), visits AS (
    SELECT user_id, session_no, min(client_timestamp) AS first_ts, max(client_timestamp) AS last_ts,
           count(*) AS event_count, bool_or(event_type = 'checkout') AS is_purchased
    FROM numbered
    GROUP BY ALL
)
SELECT user_id, count(*) AS sessions, count(*) FILTER (is_purchased) AS purchased_sessions,
       sum(event_count)::BIGINT AS event_count, sum(last_ts - first_ts)::BIGINT AS total_duration_ms,
       max(first_ts) AS last_session_start_ts,
       count(*) - coalesce(max(session_no) FILTER (is_purchased), 0) AS sessions_since_purchase
FROM visits
GROUP BY user_id

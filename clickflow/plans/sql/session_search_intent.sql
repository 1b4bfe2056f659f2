WITH events AS (
    SELECT DISTINCT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
), searches AS (
    SELECT *, payload['search_query'] AS typed FROM events WHERE event_type = 'search'
)
SELECT session_id, count(*) AS searches, count(DISTINCT typed) AS distinct_queries,
       last(typed ORDER BY client_timestamp, event_id) FILTER (typed IS NOT NULL) AS last_query,
       max(client_timestamp) FILTER (typed IS NOT NULL) AS last_query_ts
FROM searches
GROUP BY 1

WITH events AS (
    SELECT DISTINCT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
), steps AS (
    SELECT *, count(*) FILTER (event_type = 'search') OVER timeline AS search_no
    FROM events
    WINDOW timeline AS (PARTITION BY session_id ORDER BY client_timestamp, event_id)
), searches AS (
    SELECT session_id,
           max(regexp_replace(trim(lower(payload['search_query']), ' '), ' +', ' ', 'g'))
               FILTER (event_type = 'search') AS query_text,
           bool_or(event_type = 'page_view' AND payload['sku'] IS NOT NULL) AS viewed,
           bool_or(event_type = 'add_to_cart') AS carted,
           bool_or(event_type = 'checkout') AS bought
    FROM steps
    GROUP BY session_id, search_no
)
SELECT query_text, count(*) AS searches, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (viewed) AS with_view,
       count(*) FILTER (carted) AS with_cart,
       count(*) FILTER (bought) AS with_checkout
FROM searches
WHERE query_text <> ''
GROUP BY 1

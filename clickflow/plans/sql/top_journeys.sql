WITH events AS (
    SELECT DISTINCT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
), visits AS (
    SELECT *, regexp_extract(page_url, '^[^?#]*') AS page FROM events WHERE page_url IS NOT NULL
), paths AS (
    SELECT session_id, page AS page_1, lead(page) OVER timeline AS page_2, lead(page, 2) OVER timeline AS page_3
    FROM visits
    WINDOW timeline AS (PARTITION BY session_id ORDER BY client_timestamp, event_id)
)
SELECT row_number() OVER (ORDER BY count(DISTINCT session_id) DESC, page_1, page_2, page_3)::INT AS place,
       page_1, page_2, page_3, count(DISTINCT session_id) AS sessions, count(*) AS occurrences
FROM paths
WHERE page_3 IS NOT NULL
GROUP BY page_1, page_2, page_3
QUALIFY place <= 100

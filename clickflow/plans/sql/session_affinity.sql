WITH events AS (
    SELECT DISTINCT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
), favourites AS (
    SELECT session_id, payload['category'] AS affinity_category, count(*) AS views
    FROM events
    WHERE event_type = 'page_view' AND payload['category'] IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY count(*) DESC, affinity_category) = 1
)
SELECT session_id,
       count(payload['category']) FILTER (event_type = 'page_view') AS category_views,
       count(DISTINCT payload['category']) FILTER (event_type = 'page_view') AS categories,
       affinity_category,
       views / category_views AS affinity_share
FROM events LEFT JOIN favourites USING (session_id)
GROUP BY session_id, affinity_category, views

WITH events AS (
    SELECT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
      AND server_timestamp - client_timestamp <= 300000
), windows AS (
    SELECT event_type,
           client_timestamp - (client_timestamp % 300000 + 300000) % 300000 - 300000 * unnest(range(12)) AS window_start
    FROM events
)
SELECT window_start, window_start + 3600000 AS window_end,
       count(*) FILTER (event_type = 'page_view') AS page_views_count,
       count(*) FILTER (event_type = 'add_to_cart') AS adds_to_cart_count,
       count(*) FILTER (event_type = 'checkout') AS purchases_count,
       purchases_count / nullif(page_views_count, 0) AS conversion_rate
FROM windows
GROUP BY 1

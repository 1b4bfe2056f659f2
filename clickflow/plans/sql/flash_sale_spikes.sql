WITH events AS (
    SELECT DISTINCT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
), minutes AS (
    SELECT payload['sku'] AS product_id,
           client_timestamp - (client_timestamp % 60000 + 60000) % 60000 AS window_start,
           count(*) AS views
    FROM events
    WHERE event_type = 'page_view' AND payload['sku'] IS NOT NULL
    GROUP BY 1, 2
)
SELECT this.product_id, this.window_start, this.views, coalesce(sum(earlier.views), 0)::BIGINT AS prior_views
FROM minutes AS this
LEFT JOIN minutes AS earlier
       ON earlier.product_id = this.product_id
      AND earlier.window_start BETWEEN this.window_start - 3600000 AND this.window_start - 1
GROUP BY 1, 2, 3
HAVING this.views >= 3 AND 12 * this.views > prior_views

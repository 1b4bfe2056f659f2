SELECT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')::VARCHAR AS is_bot,
       coalesce(['US', 'GB', 'IN', 'DE', 'CA'][
           try_cast(regexp_extract(ip_address, '^([0-9]{1,9})([.][^.]*){3}$', 1) AS INT) % 5 + 1
       ], 'Unknown') AS country_code,
       count(*) AS row_count,
       count(DISTINCT user_id) AS users,
       count(DISTINCT session_id) AS sessions,
       count(*) / sum(count(*)) OVER () AS share
FROM shop_events
GROUP BY 1, 2

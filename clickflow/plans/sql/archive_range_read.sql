SELECT epoch_ms(client_timestamp)::DATE AS event_date, event_type,
       count(*) AS row_count,
       count(*) FILTER (regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')) AS bot_rows,
       count(DISTINCT user_id) AS users,
       count(DISTINCT ip_address) AS addresses
FROM shop_events
WHERE client_timestamp BETWEEN epoch_ms(TIMESTAMP '2025-03-04') AND epoch_ms(TIMESTAMP '2025-03-06') - 1
GROUP BY 1, 2

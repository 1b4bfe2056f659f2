WITH events AS (
    SELECT DISTINCT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
), lookups AS (
    SELECT DISTINCT *
    FROM (SELECT request_id, requested_ms, unnest(session_ids) AS session_id FROM lookup_requests)
    WHERE session_id IS NOT NULL
)
SELECT request_id, lookups.session_id,
       count(event_id) AS event_count,
       count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
       coalesce(bool_or(event_type = 'checkout'), false) AS is_purchased,
       max(client_timestamp) AS last_activity_timestamp,
       last(payload['sku'] ORDER BY client_timestamp, event_id) FILTER (payload['sku'] IS NOT NULL) AS last_sku
FROM lookups LEFT JOIN events ON events.session_id = lookups.session_id AND server_timestamp <= requested_ms
GROUP BY 1, 2

SELECT event_id, 10 AS field_count, user_id, session_id, event_type, client_timestamp, server_timestamp,
       ip_address, user_agent, page_url, coalesce(cardinality(payload), 0)::INT AS payload_size, payload['sku'] AS sku
FROM shop_events
UNION
SELECT event_id, 8, user_id, session_id, event_type, client_timestamp, server_timestamp,
       ip_address, user_agent, NULL, 0, NULL
FROM legacy_events
WHERE event_id NOT IN (SELECT event_id FROM shop_events)

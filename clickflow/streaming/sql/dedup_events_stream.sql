SELECT DISTINCT event_id, user_id, session_id, event_type, client_timestamp, server_timestamp, page_url,
       payload['sku'] AS sku
FROM shop_events

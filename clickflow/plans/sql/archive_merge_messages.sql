WITH objects AS (
    SELECT *, CASE WHEN json_type(try_cast(message_value AS JSON)) = 'OBJECT' THEN try_cast(message_value AS JSON) END AS doc
    FROM topic_messages
), decoded AS (
    SELECT *,
           doc ->> 'event_id' AS event_id,
           doc ->> 'user_id' AS user_id,
           doc ->> 'session_id' AS session_id,
           doc ->> 'event_type' AS event_type,
           doc ->> 'ip_address' AS ip_address,
           doc ->> 'user_agent' AS user_agent,
           CASE WHEN json_type(doc, '$.client_timestamp') LIKE '%BIGINT'
                THEN try_cast(doc ->> 'client_timestamp' AS BIGINT) END AS client_timestamp,
           CASE WHEN json_type(doc, '$.server_timestamp') LIKE '%BIGINT'
                THEN try_cast(doc ->> 'server_timestamp' AS BIGINT) END AS server_timestamp,
           doc ->> '$.payload.sku' AS sku
    FROM objects
)
SELECT DISTINCT event_id, 'archive' AS origin, user_id, event_type, client_timestamp, payload['sku'] AS sku
FROM shop_events
UNION ALL
SELECT event_id, 'topic', user_id, event_type, client_timestamp, sku
FROM decoded
WHERE (event_id || user_id || session_id || event_type || client_timestamp || server_timestamp) IS NOT NULL
  AND event_id NOT IN (SELECT event_id FROM shop_events)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY broker_time, topic_partition, message_offset) = 1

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
SELECT topic_partition, message_offset, user_id AS out_key, event_id, event_type, client_timestamp, sku,
       regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')::VARCHAR AS is_bot,
       coalesce(['US', 'GB', 'IN', 'DE', 'CA'][
           try_cast(regexp_extract(ip_address, '^([0-9]{1,9})([.][^.]*){3}$', 1) AS INT) % 5 + 1
       ], 'Unknown') AS country_code
FROM decoded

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
), checked AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'malformed' ELSE concat_ws(',',
        CASE WHEN coalesce(json_type(doc, '$.event_id') = 'VARCHAR', false) THEN NULL ELSE 'event_id' END,
        CASE WHEN coalesce(json_type(doc, '$.user_id') = 'VARCHAR', false) THEN NULL ELSE 'user_id' END,
        CASE WHEN coalesce(json_type(doc, '$.session_id') = 'VARCHAR', false) THEN NULL ELSE 'session_id' END,
        CASE WHEN coalesce(json_type(doc, '$.event_type') = 'VARCHAR', false) THEN NULL ELSE 'event_type' END,
        CASE WHEN client_timestamp IS NULL THEN 'client_timestamp' END,
        CASE WHEN server_timestamp IS NULL THEN 'server_timestamp' END,
        CASE WHEN coalesce(json_type(doc, '$.ip_address') = 'VARCHAR', false) THEN NULL ELSE 'ip_address' END,
        CASE WHEN coalesce(json_type(doc, '$.user_agent') = 'VARCHAR', false) THEN NULL ELSE 'user_agent' END,
        CASE WHEN json_type(doc, '$.page_url') NOT IN ('NULL', 'VARCHAR') THEN 'page_url' END,
        CASE WHEN json_type(doc, '$.payload') <> 'OBJECT'
               OR len(list_filter(json_type(doc, '$.payload.*'), lambda kind: kind <> 'VARCHAR')) > 0 THEN 'payload' END
    ) END AS problems
    FROM decoded
)
SELECT topic_partition, message_offset, problems, message_value
FROM checked
WHERE problems <> ''

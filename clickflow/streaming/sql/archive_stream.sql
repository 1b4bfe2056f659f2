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
), dated AS (
    SELECT *,
           CASE WHEN client_timestamp BETWEEN 0 AND 253402300799999 THEN epoch_ms(client_timestamp)::DATE END AS client_date
    FROM decoded
)
SELECT topic_partition, message_offset,
       coalesce(client_date, make_timestamp(epoch_us(broker_time))::DATE) AS event_date,
       CASE WHEN client_date IS NULL THEN 'broker' ELSE 'client' END AS dated_by,
       message_key, message_value
FROM dated

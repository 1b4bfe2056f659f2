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
    SELECT *, (event_id || user_id || session_id || event_type || client_timestamp || server_timestamp
               || ip_address || user_agent) IS NOT NULL AS is_valid
    FROM decoded
)
SELECT epoch_us(broker_time) // 60000000 * 60000 AS window_start,
       count(*) AS messages,
       count(*) FILTER (doc IS NULL) AS malformed,
       count(*) FILTER (doc IS NOT NULL AND NOT is_valid) AS incomplete,
       count(*) FILTER (is_valid) AS valid,
       count(*) FILTER (is_valid AND server_timestamp::HUGEINT - client_timestamp > 300000) AS late,
       count(*) FILTER (is_valid AND regexp_matches(lower(user_agent), 'bot|crawler|spider|scrape|headless')) AS bots
FROM checked
GROUP BY 1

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
), events AS (
    SELECT * FROM decoded
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
      AND client_timestamp IS NOT NULL
      AND coalesce(server_timestamp::HUGEINT - client_timestamp, 0) <= 300000
)
SELECT sku AS product_id,
       client_timestamp - (client_timestamp % 60000 + 60000) % 60000 AS window_start,
       window_start + 60000 AS window_end,
       count(*) FILTER (event_type = 'page_view') AS page_views_count,
       count(*) FILTER (event_type = 'add_to_cart') AS adds_to_cart_count,
       count(*) FILTER (event_type = 'checkout') AS purchases_count
FROM events
GROUP BY 1, 2

WITH objects AS (
    SELECT *, CASE WHEN json_type(try_cast(message_value AS JSON)) = 'OBJECT' THEN try_cast(message_value AS JSON) END AS doc
    FROM topic_messages
), members AS (
    SELECT broker_time, member.key AS field_name, member.type AS kind, member.value::VARCHAR AS written
    FROM objects, json_each(doc) AS member
    QUALIFY row_number() OVER (PARTITION BY topic_partition, message_offset, member.key ORDER BY member.id DESC) = 1
)
SELECT field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN regexp_full_match(written, '-?[0-9]+') THEN 'integer'
            WHEN kind = 'DOUBLE' THEN 'float'
            ELSE lower(kind) END AS json_type,
       count(*) AS messages,
       count(*) / (SELECT count(doc) FROM objects) AS share,
       field_name IN ('event_id', 'user_id', 'session_id', 'event_type', 'client_timestamp', 'server_timestamp',
                      'ip_address', 'user_agent', 'page_url', 'payload') AS is_known,
       min(epoch_us(broker_time)) // 1000 AS first_seen,
       max(epoch_us(broker_time)) // 1000 AS last_seen
FROM members
GROUP BY 1, 2

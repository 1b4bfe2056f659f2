WITH top_keys AS (
    SELECT topic_partition, message_key AS top_key, count(*) AS top_key_messages
    FROM topic_messages
    WHERE message_key IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY topic_partition ORDER BY count(*) DESC, message_key) = 1
)
SELECT topic_partition, count(*) AS messages,
       coalesce(sum(strlen(message_value)), 0)::BIGINT AS value_bytes,
       count(DISTINCT message_key) AS distinct_keys,
       max(top_key) AS top_key,
       coalesce(max(top_key_messages), 0) AS top_key_messages,
       count(*) / avg(count(*)) OVER () AS load_ratio
FROM topic_messages LEFT JOIN top_keys USING (topic_partition)
GROUP BY 1

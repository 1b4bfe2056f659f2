WITH current_writes AS (
    SELECT *, coalesce(cardinality(hash_fields), 0)::INT AS field_count,
           (SELECT max(written_ms) FROM profile_writes) - written_ms AS age_ms
    FROM profile_writes
    QUALIFY row_number() OVER (PARTITION BY store_key ORDER BY written_ms DESC, write_id DESC) = 1
)
SELECT store_key[9:] AS session_id,
       coalesce(hash_fields['user_id'], 'unknown') AS user_id,
       CASE WHEN hash_fields['event_count'] IS NULL THEN 0
            WHEN regexp_full_match(hash_fields['event_count'], '-?[0-9]{1,18}')
            THEN try_cast(hash_fields['event_count'] AS BIGINT) END AS event_count,
       coalesce(lower(hash_fields['is_purchased']) = 'true', false) AS is_purchased,
       CASE WHEN hash_fields['last_activity_timestamp'] IS NULL THEN 0
            WHEN regexp_full_match(hash_fields['last_activity_timestamp'], '-?[0-9]{1,18}')
            THEN try_cast(hash_fields['last_activity_timestamp'] AS BIGINT) END AS last_active,
       event_count IS NOT NULL AND last_active IS NOT NULL AS readable,
       age_ms <= 7200000 AS is_active
FROM current_writes
WHERE starts_with(store_key, 'session:') AND field_count > 0

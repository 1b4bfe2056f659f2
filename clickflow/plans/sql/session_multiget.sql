WITH lookups AS (
    SELECT DISTINCT *
    FROM (SELECT request_id, requested_ms, unnest(session_ids) AS session_id FROM lookup_requests)
    WHERE session_id IS NOT NULL
), answers AS (
    SELECT *, requested_ms - written_ms AS age_ms
    FROM lookups JOIN profile_writes ON store_key = 'session:' || session_id AND written_ms <= requested_ms
    QUALIFY row_number() OVER (PARTITION BY request_id, session_id ORDER BY written_ms DESC, write_id DESC) = 1
)
SELECT request_id, session_id, write_id, age_ms,
       coalesce(hash_fields['user_id'], 'unknown') AS user_id,
       coalesce(lower(hash_fields['is_purchased']) = 'true', false) AS is_purchased,
       hash_fields['affinity_category'] AS affinity_category
FROM answers
WHERE cardinality(hash_fields) > 0 AND age_ms <= 7200000

WITH current_writes AS (
    SELECT *, coalesce(cardinality(hash_fields), 0)::INT AS field_count,
           (SELECT max(written_ms) FROM profile_writes) - written_ms AS age_ms
    FROM profile_writes
    QUALIFY row_number() OVER (PARTITION BY store_key ORDER BY written_ms DESC, write_id DESC) = 1
)
SELECT store_key, write_id,
       CASE WHEN field_count = 0 THEN 'deleted' WHEN age_ms > 7200000 THEN 'expired' ELSE 'active' END AS status,
       CASE WHEN field_count > 0 THEN written_ms + 7200000 END AS expires_at,
       field_count
FROM current_writes

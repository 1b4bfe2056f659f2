WITH lookups AS (
    SELECT DISTINCT request_id, requested_ms, unnest(session_ids) AS session_id FROM lookup_requests
), answers AS (
    SELECT requested_ms,
           CASE WHEN write_id IS NULL THEN 'unknown'
                WHEN coalesce(cardinality(hash_fields), 0) = 0 THEN 'deleted'
                WHEN requested_ms - written_ms > 7200000 THEN 'expired'
                ELSE 'hit' END AS outcome
    FROM lookups LEFT JOIN profile_writes ON store_key = 'session:' || session_id AND written_ms <= requested_ms
    WHERE session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id, session_id ORDER BY written_ms DESC, write_id DESC) = 1
)
SELECT requested_ms - (requested_ms % 3600000 + 3600000) % 3600000 AS window_start,
       count(*) AS lookups,
       count(*) FILTER (outcome = 'hit') AS hits,
       count(*) FILTER (outcome = 'expired') AS expired,
       count(*) FILTER (outcome = 'deleted') AS deleted,
       count(*) FILTER (outcome = 'unknown') AS unknown,
       hits / lookups AS hit_rate
FROM answers
GROUP BY 1

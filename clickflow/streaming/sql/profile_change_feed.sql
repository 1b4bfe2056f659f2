WITH writes AS (
    SELECT DISTINCT store_key, write_id, written_ms, coalesce(cardinality(hash_fields), 0)::INT AS entries
    FROM profile_writes
), syncs AS (
    SELECT DISTINCT store_key, moment + (60000 - moment % 60000) % 60000 AS sync_ms
    FROM (SELECT store_key, unnest([written_ms, written_ms + 7200001]) AS moment FROM writes)
    WHERE sync_ms < (SELECT max(written_ms) FROM writes) + 60000
), states AS (
    SELECT sync_ms, writes.*, entries > 0 AND sync_ms <= written_ms + 7200000 AS is_served
    FROM syncs JOIN writes ON syncs.store_key = writes.store_key AND written_ms <= sync_ms
    QUALIFY row_number() OVER (PARTITION BY syncs.store_key, sync_ms ORDER BY written_ms DESC, write_id DESC) = 1
), steps AS (
    SELECT *, lag(is_served, 1, false) OVER along AS was_served, lag(write_id) OVER along AS earlier_write_id
    FROM states
    WINDOW along AS (PARTITION BY store_key ORDER BY sync_ms)
)
SELECT sync_ms, store_key,
       CASE WHEN NOT was_served THEN 'insert' WHEN is_served THEN 'update'
            WHEN entries = 0 THEN 'delete' ELSE 'expire' END AS change_type,
       write_id, if(is_served, entries, NULL) AS field_count, if(is_served, written_ms + 7200000, NULL) AS expires_at
FROM steps
WHERE is_served <> was_served OR is_served AND write_id <> earlier_write_id

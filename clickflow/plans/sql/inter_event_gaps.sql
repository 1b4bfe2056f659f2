WITH events AS (
    SELECT DISTINCT * FROM shop_events
), gaps AS (
    SELECT *, client_timestamp - lag(client_timestamp) OVER timeline AS gap, row_number() OVER timeline AS step
    FROM events
    WINDOW timeline AS (PARTITION BY user_id ORDER BY client_timestamp, event_id)
)
SELECT user_id, count(gap) AS gaps, min(gap) AS min_gap_ms, median(gap)::DOUBLE AS median_gap_ms, max(gap) AS max_gap_ms,
       count(*) FILTER (gap < 500) AS fast_gaps,
       count(*) FILTER (gap >= 1800000) AS session_breaks
FROM gaps
GROUP BY 1

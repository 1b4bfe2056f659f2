WITH numbered AS (
    SELECT delivered_ms, delivered_ms - server_timestamp AS held_ms,
           row_number() OVER (PARTITION BY event_id ORDER BY delivered_ms) AS copy_no
    FROM event_deliveries
)
SELECT delivered_ms - (delivered_ms % 60000 + 60000) % 60000 AS window_start,
       count(*) AS deliveries,
       count(*) FILTER (copy_no > 1) AS redeliveries,
       count(*) FILTER (copy_no = 1 AND held_ms > 60000) AS stalled_events,
       max(held_ms) FILTER (copy_no = 1) AS max_held_ms
FROM numbered
GROUP BY 1

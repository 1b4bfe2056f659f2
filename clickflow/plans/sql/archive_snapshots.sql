WITH loaded AS (
    SELECT server_timestamp - (server_timestamp % 86400000 + 86400000) % 86400000 AS arrival_day,
           CASE WHEN client_timestamp BETWEEN 0 AND 253402300799999 THEN epoch_ms(client_timestamp)::DATE END AS event_date
    FROM shop_events
), snapshots AS (
    SELECT arrival_day AS loaded_day, row_number() OVER (ORDER BY arrival_day)::INT AS snapshot_no
    FROM loaded
    GROUP BY 1
)
SELECT snapshot_no, event_date, loaded_day, count(*) AS row_count, count(*) FILTER (arrival_day = loaded_day) AS added_rows
FROM snapshots JOIN loaded ON arrival_day <= loaded_day
GROUP BY 1, 2, 3

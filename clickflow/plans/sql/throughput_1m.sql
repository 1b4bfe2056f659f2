WITH loads AS (
    SELECT server_timestamp - (server_timestamp % 1000 + 1000) % 1000 AS second_start, count(*) AS n
    FROM shop_events
    GROUP BY 1
)
SELECT second_start - (second_start % 60000 + 60000) % 60000 AS window_start,
       sum(n)::BIGINT AS row_count, sum(n) / 60 AS mean_per_second, max(n) AS peak_per_second,
       first(second_start ORDER BY n DESC, second_start) AS peak_second, count(*)::INT AS active_seconds
FROM loads
GROUP BY 1

WITH events AS (
    SELECT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
), batched AS (
    SELECT *, server_timestamp - (server_timestamp % 60000 + 60000) % 60000 AS batch_start FROM events
), marks AS (
    SELECT batch_start,
           max(max(client_timestamp)) OVER earlier - 300000 AS watermark,
           max(max(least(client_timestamp, server_timestamp))) OVER earlier - 300000 AS capped_watermark
    FROM batched
    GROUP BY 1
    WINDOW earlier AS (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT batch_start, count(*) AS row_count,
       watermark, count(*) FILTER (client_timestamp < watermark) AS behind_rows,
       capped_watermark, count(*) FILTER (client_timestamp < capped_watermark) AS capped_behind_rows
FROM batched JOIN marks USING (batch_start)
GROUP BY batch_start, watermark, capped_watermark

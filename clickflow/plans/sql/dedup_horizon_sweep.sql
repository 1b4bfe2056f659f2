WITH redeliveries AS (
    SELECT event_type, delivered_ms - min(delivered_ms) OVER (PARTITION BY event_id) AS lag_ms
    FROM event_deliveries
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivered_ms) > 1
), tried AS (
    SELECT *, unnest([60000, 300000, 1800000, 3600000, 7200000])::BIGINT AS horizon_ms FROM redeliveries
)
SELECT horizon_ms,
       count(*) FILTER (lag_ms > horizon_ms) AS missed_copies,
       count(*) FILTER (lag_ms > horizon_ms AND event_type = 'checkout') AS missed_checkouts,
       count(*) FILTER (lag_ms > horizon_ms) / count(*) AS missed_share
FROM tried
GROUP BY 1

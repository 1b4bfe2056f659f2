WITH samples AS (
    SELECT DISTINCT * FROM metric_samples
    WHERE isfinite(sample_value) AND metric_name = 'collector_events_received_total'
), steps AS (
    SELECT *, lag(sample_value) OVER (PARTITION BY job_name, instance_name ORDER BY scraped_ms) AS earlier
    FROM samples
)
SELECT scraped_ms - (scraped_ms % 60000 + 60000) % 60000 AS window_start,
       sum(CASE WHEN sample_value < earlier THEN sample_value ELSE sample_value - earlier END) AS received,
       received / 60 AS per_second,
       count(*) FILTER (sample_value < earlier) AS restarts,
       count(DISTINCT (job_name, instance_name)) AS series_count
FROM steps
WHERE earlier IS NOT NULL
GROUP BY 1

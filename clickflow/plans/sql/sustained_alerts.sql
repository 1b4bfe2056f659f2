WITH samples AS (
    SELECT DISTINCT * FROM metric_samples
    WHERE isfinite(sample_value)
), rules (alert_name, severity, metric_name, threshold, duration_ms) AS (
    VALUES ('HighConsumerLag', 'critical', 'kafka_consumergroup_lag', 100000, 120000),
           ('SparkBatchDelay', 'warning', 'spark_batch_duration_seconds', 30, 300000)
), gaps AS (
    SELECT *, scraped_ms - lag(scraped_ms) OVER series AS gap
    FROM samples JOIN rules USING (metric_name)
    WINDOW series AS (PARTITION BY metric_name, job_name, instance_name ORDER BY scraped_ms)
), runs AS (
    SELECT *, count(*) FILTER (sample_value <= threshold OR gap > 300000) OVER series AS run
    FROM gaps
    WINDOW series AS (PARTITION BY metric_name, job_name, instance_name ORDER BY scraped_ms)
), high AS (
    SELECT *, min(scraped_ms) OVER (PARTITION BY metric_name, job_name, instance_name, run) AS started_ms
    FROM runs
    WHERE sample_value > threshold
)
SELECT alert_name, job_name, instance_name, started_ms, severity,
       min(scraped_ms) FILTER (scraped_ms - started_ms >= duration_ms) AS fired_ms,
       max(scraped_ms) AS ended_ms, count(*) AS samples, max(sample_value) AS peak
FROM high
GROUP BY 1, 2, 3, 4, 5
HAVING fired_ms IS NOT NULL

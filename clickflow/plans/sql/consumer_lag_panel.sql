WITH samples AS (
    SELECT DISTINCT * FROM metric_samples
    WHERE isfinite(sample_value) AND metric_name = 'kafka_consumergroup_lag'
), taken AS (
    SELECT job_name, instance_name, scraped_ms - (scraped_ms % 60000 + 60000) % 60000 AS window_start,
           arg_max(sample_value, scraped_ms) AS backlog
    FROM samples
    GROUP BY 1, 2, 3
), minutes AS (
    SELECT job_name, window_start, count(*) AS instances, sum(backlog) AS total_lag, max(backlog) AS max_lag,
           first(instance_name ORDER BY backlog DESC, instance_name) AS worst_instance
    FROM taken
    GROUP BY 1, 2
)
SELECT this.*, this.total_lag - earlier.total_lag AS lag_change
FROM minutes AS this
LEFT JOIN minutes AS earlier ON earlier.job_name = this.job_name AND earlier.window_start = this.window_start - 60000

WITH events AS (
    SELECT * FROM shop_events
    WHERE NOT regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')
), buckets AS (
    SELECT payload['sku'] AS product_id, md5(event_id)[1] AS bucket, count(*) AS n
    FROM events
    GROUP BY 1, 2
)
SELECT product_id,
       sum(n)::BIGINT AS row_count,
       sum(n) / sum(sum(n)) OVER () AS share,
       sum(n) / avg(sum(n)) OVER () AS skew,
       count(*)::INT AS buckets_used,
       max(n) AS largest_bucket,
       max(n) / (SELECT avg(n) FROM buckets) AS salted_skew
FROM buckets
GROUP BY 1

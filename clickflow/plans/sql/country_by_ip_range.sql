WITH octets AS (
    SELECT DISTINCT ip_address,
           CASE WHEN regexp_full_match(ip_address, '[0-9]{1,3}([.][0-9]{1,3}){3}')
                THEN try_cast(string_split(ip_address, '.') AS BIGINT[]) END AS o
    FROM shop_events
), addresses AS (
    SELECT ip_address,
           CASE WHEN list_max(o) <= 255 THEN ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] END AS ip_number,
           o[1] IN (10, 127) OR (o[1] = 172 AND o[2] BETWEEN 16 AND 31) OR (o[1] = 192 AND o[2] = 168) AS is_private
    FROM octets
), located AS (
    SELECT ip_address, block_id, country_code
    FROM addresses JOIN geo_blocks ON ip_number BETWEEN ip_lo AND ip_hi
    WHERE NOT is_private AND country_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ip_address ORDER BY ip_hi::HUGEINT - ip_lo, block_id) = 1
)
SELECT DISTINCT event_id, block_id, coalesce(country_code, 'Unknown') AS country_code
FROM shop_events LEFT JOIN located USING (ip_address)

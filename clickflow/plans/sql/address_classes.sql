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
)
SELECT addresses.ip_address, ip_number,
       CASE WHEN coalesce(addresses.ip_address, '') = '' THEN 'missing'
            WHEN ip_number IS NULL THEN 'unparsed'
            WHEN is_private THEN 'private'
            ELSE 'public' END AS address_class,
       count(DISTINCT event_id) AS event_count,
       count(DISTINCT user_id) AS users
FROM shop_events JOIN addresses ON shop_events.ip_address IS NOT DISTINCT FROM addresses.ip_address
GROUP BY 1, 2, 3

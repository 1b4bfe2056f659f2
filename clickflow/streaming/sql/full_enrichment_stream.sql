WITH decoded AS (
    SELECT topic_partition, message_offset, try_cast(message_value AS JSON) AS doc,
           doc ->> 'event_id' AS event_id,
           doc ->> 'ip_address' AS ip_address,
           lower(coalesce(doc ->> 'user_agent', '')) AS agent
    FROM topic_messages
), octets AS (
    SELECT DISTINCT ip_address,
           CASE WHEN regexp_full_match(ip_address, '[0-9]{1,3}([.][0-9]{1,3}){3}')
                THEN try_cast(string_split(ip_address, '.') AS BIGINT[]) END AS o
    FROM decoded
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
SELECT topic_partition, message_offset, event_id,
       regexp_matches(agent, 'bot|crawler|spider|scrape|headless')::VARCHAR AS is_bot,
       coalesce(country_code, 'Unknown') AS country_code,
       CASE WHEN regexp_matches(agent, 'bot|crawler|spider|scrape|headless') THEN 'Bot'
            WHEN agent LIKE '%ipad%' OR (agent LIKE '%android%' AND agent NOT LIKE '%mobile%') THEN 'Tablet'
            WHEN agent LIKE '%iphone%' OR agent LIKE '%mobile%' THEN 'Mobile'
            ELSE 'Desktop' END AS device,
       CASE WHEN agent LIKE '%windows%' THEN 'Windows'
            WHEN agent LIKE '%iphone%' OR agent LIKE '%ipad%' THEN 'iOS'
            WHEN agent LIKE '%macintosh%' THEN 'macOS'
            WHEN agent LIKE '%android%' THEN 'Android'
            WHEN agent LIKE '%linux%' THEN 'Linux'
            ELSE 'Other' END AS os,
       CASE WHEN agent LIKE '%edg/%' OR agent LIKE '%edge/%' THEN 'Edge'
            WHEN agent LIKE '%chrome/%' THEN 'Chrome'
            WHEN agent LIKE '%safari/%' THEN 'Safari'
            WHEN agent LIKE '%firefox/%' THEN 'Firefox'
            ELSE 'Other' END AS browser
FROM decoded LEFT JOIN located USING (ip_address)

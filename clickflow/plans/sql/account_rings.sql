WITH RECURSIVE sightings AS (
    SELECT user_id, ip_address,
           bool_or(regexp_matches(lower(coalesce(user_agent, '')), 'bot|crawler|spider|scrape|headless')) AS is_bot
    FROM shop_events
    WHERE user_id NOT IN ('usr_guest', '')
    GROUP BY 1, 2
), homes AS (
    SELECT * FROM sightings
    WHERE ip_address <> ''
    QUALIFY count(*) OVER (PARTITION BY ip_address) <= 20
), links AS (
    SELECT DISTINCT one.user_id, other.user_id AS neighbour
    FROM homes AS one JOIN homes AS other USING (ip_address)
), reached AS (
    SELECT DISTINCT user_id, user_id AS origin FROM sightings
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (user_id) WHERE origin < neighbour
), members AS (
    SELECT user_id, min(origin) AS ring_id, bool_or(is_bot) AS is_bot
    FROM reached JOIN sightings USING (user_id)
    GROUP BY 1
)
SELECT user_id, ring_id, count(*) OVER ring AS ring_size, count(*) FILTER (is_bot) OVER ring AS ring_bots
FROM members
WINDOW ring AS (PARTITION BY ring_id)

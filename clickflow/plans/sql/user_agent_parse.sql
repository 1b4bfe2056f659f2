WITH agents AS (
    SELECT DISTINCT event_id, lower(coalesce(user_agent, '')) AS agent FROM shop_events
)
SELECT event_id,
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
FROM agents

SELECT DISTINCT event_id,
       coalesce(['US', 'GB', 'IN', 'DE', 'CA'][
           try_cast(regexp_extract(ip_address, '^([0-9]{1,9})([.][^.]*){3}$', 1) AS INT) % 5 + 1
       ], 'Unknown') AS country_code
FROM shop_events

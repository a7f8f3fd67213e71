-- uses: ip_places
SELECT
    _id AS event_id,
    CASE WHEN ip_address IS NULL THEN 'unmatched'
         WHEN concat(country_code, region_name, city_name) = '' THEN 'empty'
         ELSE 'located' END AS match_status,
    country_code, region_name, city_name
FROM raw_events LEFT JOIN ip_places ON ip = ip_address

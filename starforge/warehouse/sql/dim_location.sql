-- uses: stg_ip_locations
SELECT
    location_key,
    max(country_code) AS country_code, max(country_name) AS country_name,
    max(region_name) AS region_name, max(city_name) AS city_name
FROM stg_ip_locations
GROUP BY location_key
UNION ALL
SELECT -1, 'Undefined', 'Undefined', 'Undefined', 'Undefined'

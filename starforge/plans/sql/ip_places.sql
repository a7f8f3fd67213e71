-- uses: stg_ip_locations
SELECT * FROM (
    SELECT
        ip_address, location_key,
        nullif(country_code, '') AS country_code,
        nullif(region_name, '') AS region_name,
        nullif(city_name, '') AS city_name
    FROM stg_ip_locations
)
QUALIFY
    row_number() OVER (PARTITION BY ip_address ORDER BY country_code, region_name, city_name) = 1

SELECT
    *,
    CAST(
        md5_number_lower(concat(country_code, chr(1), region_name, chr(1), city_name)) >> 1
        AS BIGINT
    ) AS location_key
FROM (
    SELECT
        ip AS ip_address,
        CASE WHEN NOT regexp_matches(upper(COLUMNS('.*_(code|name)')), 'MISSING|INVALID|ERROR')
            THEN COLUMNS('.*_(code|name)') END AS "\0"
    FROM raw_ip_locations
    WHERE regexp_matches(ip, '[^\s\v\x85\pZ]')
)

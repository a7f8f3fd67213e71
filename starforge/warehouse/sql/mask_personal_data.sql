-- uses: dim_customer, fact_sales, stg_ip_locations
WITH tagged (table_name, column_name, kind, row_count, filled, different) AS (
    SELECT
        'dim_customer', 'email_address', 'email',
        count(*), count(email_address), count(DISTINCT email_address)
    FROM dim_customer
    UNION ALL
    SELECT 'fact_sales', 'ip_address', 'ip', count(*), count(ip_address), count(DISTINCT ip_address)
    FROM fact_sales
    UNION ALL
    SELECT
        'stg_ip_locations', 'ip_address', 'ip',
        count(*), count(ip_address), count(DISTINCT ip_address)
    FROM stg_ip_locations
)
SELECT
    reader, table_name, column_name, row_count,
    if(reader IN (kind, 'both'), filled, 0) AS visible_rows,
    if(reader IN (kind, 'both'), different, 0) AS visible_values
FROM (SELECT *, unnest(['none', 'email', 'ip', 'both']) AS reader FROM tagged)

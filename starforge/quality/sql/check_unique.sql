-- uses: tested_values
SELECT test_name, value AS repeated_value, count(*) AS row_count
FROM tested_values
WHERE value IS NOT NULL AND test_name IN (
    'stg_ip_locations.ip_address', 'dim_date.date_key', 'dim_currency.currency_key',
    'dim_currency.currency_code', 'dim_customer.customer_key', 'dim_product.product_key',
    'dim_product.product_id', 'dim_store.store_key', 'dim_store.store_id',
    'dim_location.location_key', 'fact_exchange_rate.exchange_rate_key', 'fact_sales.fact_pk'
)
GROUP BY ALL
HAVING count(*) > 1
UNION ALL
SELECT
    'dim_location.place',
    coalesce(country_name, '<null>') || '|' || coalesce(region_name, '<null>')
        || '|' || coalesce(city_name, '<null>'),
    count(*)
FROM dim_location
WHERE coalesce(country_name, region_name, city_name) IS NOT NULL
GROUP BY country_name, region_name, city_name
HAVING count(*) > 1

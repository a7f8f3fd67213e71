-- uses: check_not_null, check_unique, check_relationships, check_business_rules, check_ranges
WITH counted (test_kind, test_name, failures) AS (
    SELECT 'not_null', test_name, null_rows FROM check_not_null
    UNION ALL
    SELECT 'relationship', test_name, orphan_rows FROM check_relationships
    UNION ALL
    SELECT 'range', 'core_ranges', count(*) FROM check_ranges
    UNION ALL
    SELECT 'unique', name, (SELECT count(*) FROM check_unique WHERE test_name = name)
    FROM unnest([
        'stg_ip_locations.ip_address', 'dim_date.date_key', 'dim_currency.currency_key',
        'dim_currency.currency_code', 'dim_customer.customer_key', 'dim_product.product_key',
        'dim_product.product_id', 'dim_store.store_key', 'dim_store.store_id',
        'dim_location.location_key', 'dim_location.place', 'fact_exchange_rate.exchange_rate_key',
        'fact_sales.fact_pk'
    ]) AS tests (name)
    UNION ALL
    SELECT 'rule', name, (SELECT count(*) FROM check_business_rules WHERE test_name = name)
    FROM unnest([
        'dim_currency.code_length', 'dim_customer.period', 'dim_customer.single_current',
        'dim_product.price_order'
    ]) AS tests (name)
)
SELECT *, failures = 0 AS passed FROM counted

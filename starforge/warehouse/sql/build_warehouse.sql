-- uses: mart_sales, dim_customer, bridge_store_domain, fact_exchange_rate
SELECT
    'mart_sales' AS table_name, 'mart' AS layer,
    count(*) AS row_count, sum(sales_usd_price) AS revenue_usd
FROM mart_sales
UNION ALL SELECT 'fact_sales', 'core', count(*), sum(sales_usd_price) FROM fact_sales
UNION ALL SELECT 'fact_exchange_rate', 'core', count(*), NULL FROM fact_exchange_rate
UNION ALL SELECT 'bridge_store_domain', 'core', count(*), NULL FROM bridge_store_domain
UNION ALL SELECT 'dim_date', 'core', count(*), NULL FROM dim_date
UNION ALL SELECT 'dim_currency', 'core', count(*), NULL FROM dim_currency
UNION ALL SELECT 'dim_customer', 'core', count(*), NULL FROM dim_customer
UNION ALL SELECT 'dim_product', 'core', count(*), NULL FROM dim_product
UNION ALL SELECT 'dim_store', 'core', count(*), NULL FROM dim_store
UNION ALL SELECT 'dim_location', 'core', count(*), NULL FROM dim_location
UNION ALL SELECT 'stg_checkout_lines', 'staging', count(*), NULL FROM checkout_lines
UNION ALL SELECT 'stg_products', 'staging', count(*), NULL FROM stg_products
UNION ALL SELECT 'stg_ip_locations', 'staging', count(*), NULL FROM stg_ip_locations
UNION ALL SELECT 'stg_store_hosts', 'staging', count(*), NULL FROM stg_store_hosts

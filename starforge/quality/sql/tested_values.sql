-- uses: fact_sales, fact_exchange_rate, bridge_store_domain, dim_customer, dim_location
-- Every value of every column that an assertion covers, as text.
WITH cells (model, name, value) AS (
    SELECT 'stg_checkout_lines', * FROM (
        SELECT CAST(COLUMNS(['order_id', 'order_timestamp', 'product_id', 'cart_index']) AS VARCHAR)
        FROM checkout_lines
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (*))
    UNION ALL SELECT 'stg_products', 'product_id', product_id FROM stg_products
    UNION ALL SELECT 'stg_ip_locations', 'ip_address', ip_address FROM stg_ip_locations
    UNION ALL SELECT 'stg_ip_locations', 'location_key', location_key FROM stg_ip_locations
    UNION ALL SELECT 'dim_date', 'date_key', date_key FROM dim_date
    UNION ALL SELECT 'dim_currency', 'currency_key', currency_key FROM dim_currency
    UNION ALL SELECT 'dim_currency', 'currency_code', currency_code FROM dim_currency
    UNION ALL SELECT 'dim_currency', 'currency_name', currency_name FROM dim_currency
    UNION ALL SELECT 'dim_customer', 'customer_key', customer_key FROM dim_customer
    UNION ALL SELECT 'dim_customer', 'customer_id', customer_id FROM dim_customer
    UNION ALL SELECT 'dim_product', 'product_key', product_key FROM dim_product
    UNION ALL SELECT 'dim_product', 'product_id', product_id FROM dim_product
    UNION ALL SELECT 'dim_store', 'store_key', store_key FROM dim_store
    UNION ALL SELECT 'dim_store', 'store_id', store_id FROM dim_store
    UNION ALL SELECT 'dim_location', 'location_key', location_key FROM dim_location
    UNION ALL SELECT 'bridge_store_domain', 'store_key', store_key FROM bridge_store_domain
    UNION ALL SELECT 'bridge_store_domain', 'domain', domain FROM bridge_store_domain
    UNION ALL
    SELECT 'fact_exchange_rate', * FROM (
        SELECT CAST(COLUMNS(['exchange_rate_key', 'currency_key', 'rate_to_usd']) AS VARCHAR)
        FROM fact_exchange_rate
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (*))
    UNION ALL
    SELECT 'fact_sales', * FROM (
        SELECT CAST(COLUMNS('fact_pk|order_id|_key') AS VARCHAR) FROM fact_sales
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (*))
)
SELECT model, name, model || '.' || name AS test_name, value FROM cells

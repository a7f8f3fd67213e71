-- uses: tested_values
SELECT test_name, count(model) - count(value) AS null_rows, count(model) AS checked_rows
FROM unnest([
    'stg_checkout_lines.order_id', 'stg_checkout_lines.order_timestamp',
    'stg_checkout_lines.product_id', 'stg_checkout_lines.cart_index', 'stg_products.product_id',
    'stg_ip_locations.ip_address', 'stg_ip_locations.location_key', 'dim_date.date_key',
    'dim_currency.currency_key', 'dim_currency.currency_code', 'dim_currency.currency_name',
    'dim_customer.customer_key', 'dim_customer.customer_id', 'dim_product.product_key',
    'dim_product.product_id', 'dim_store.store_key', 'dim_store.store_id',
    'dim_location.location_key', 'bridge_store_domain.store_key', 'bridge_store_domain.domain',
    'fact_exchange_rate.exchange_rate_key', 'fact_exchange_rate.currency_key',
    'fact_exchange_rate.rate_to_usd', 'fact_sales.fact_pk', 'fact_sales.order_id',
    'fact_sales.customer_key', 'fact_sales.date_key', 'fact_sales.product_key',
    'fact_sales.store_key', 'fact_sales.currency_key', 'fact_sales.location_key'
]) AS tests (test_name)
LEFT JOIN tested_values USING (test_name)
GROUP BY test_name

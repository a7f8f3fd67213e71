-- uses: tested_values
WITH parents AS (
    SELECT DISTINCT name, value, true AS found FROM tested_values WHERE starts_with(model, 'dim_')
)
SELECT
    test_name, count(child.value) - count(found) AS orphan_rows, count(child.value) AS checked_rows
FROM unnest([
    'stg_ip_locations.location_key', 'bridge_store_domain.store_key',
    'fact_exchange_rate.currency_key', 'fact_sales.customer_key', 'fact_sales.date_key',
    'fact_sales.product_key', 'fact_sales.store_key', 'fact_sales.currency_key',
    'fact_sales.location_key'
]) AS tests (test_name)
LEFT JOIN tested_values child USING (test_name)
LEFT JOIN parents USING (name, value)
GROUP BY test_name

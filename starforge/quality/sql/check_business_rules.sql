-- uses: dim_product, dim_customer, dim_currency
SELECT 'dim_product.price_order' AS test_name, product_id AS subject_id
FROM dim_product WHERE min_price > max_price
UNION ALL
SELECT 'dim_customer.period', customer_id FROM dim_customer WHERE end_date <= start_date
UNION ALL
SELECT 'dim_currency.code_length', currency_code FROM dim_currency WHERE length(currency_code) <> 3
UNION ALL
SELECT 'dim_customer.single_current', customer_id
FROM dim_customer GROUP BY customer_id HAVING count_if(is_current) > 1

-- uses: fact_sales, dim_date, dim_product, dim_location, dim_store, dim_currency
SELECT
    fact_pk, order_id, order_timestamp,
    full_date, year_number, quarter_number, month_number, month_name, day_name, is_weekend,
    product_id, product_name, category_name, gender, country_name, city_name, store_id,
    dim_currency.currency_code, currency_name,
    order_qty, unit_price, sales_amount, rate_to_usd, sales_usd_price
FROM fact_sales
LEFT JOIN dim_date USING (date_key)
LEFT JOIN dim_product USING (product_key)
LEFT JOIN dim_location USING (location_key)
LEFT JOIN dim_store USING (store_key)
LEFT JOIN dim_currency USING (currency_key)

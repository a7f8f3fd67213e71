-- uses: fact_sales, dim_location
SELECT
    count(*) AS fact_rows,
    count(*) - count(sales_usd_price) AS no_usd_amount,
    count(*) - count(rate_to_usd) AS no_rate,
    count(*) - count(unit_price) AS no_price,
    count(*) FILTER (customer_key = -1) AS unknown_customer,
    count(*) FILTER (product_key = -1) AS unknown_product,
    count(*) FILTER (location_key = -1) AS unknown_location,
    count(*) FILTER (date_key = -1) AS unknown_date,
    count(*) FILTER (store_key = -1) AS unknown_store,
    count(*) FILTER (currency_key = -1) AS unknown_currency,
    count(*) FILTER (concat(country_code, region_name, city_name) = '') AS empty_geography
FROM fact_sales JOIN dim_location USING (location_key)

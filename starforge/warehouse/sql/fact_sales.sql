-- uses: collapse_order_lines, customer_versions, ip_places
-- uses: dim_product, dim_store, dim_currency, dim_date
SELECT
    CAST(md5_number_lower(l.order_id || chr(1) || l.product_id) >> 1 AS BIGINT) AS fact_pk,
    l.order_id,
    l.product_id AS source_product_id,
    coalesce((SELECT product_key FROM dim_product WHERE product_id = l.product_id), -1)
        AS product_key,
    coalesce((
        SELECT customer_key FROM customer_versions
        WHERE customer_id = l.user_id_db
          AND start_date <= l.order_timestamp AND l.order_timestamp < end_date
    ), -1) AS customer_key,
    coalesce((SELECT date_key FROM dim_date WHERE full_date = CAST(l.order_timestamp AS DATE)), -1)
        AS date_key,
    coalesce((SELECT store_key FROM dim_store WHERE store_id = l.store_id), -1) AS store_key,
    coalesce((SELECT currency_key FROM dim_currency WHERE currency_code = l.currency_code), -1)
        AS currency_key,
    coalesce((SELECT location_key FROM ip_places WHERE ip_address = l.ip_address), -1)
        AS location_key,
    l.order_timestamp, l.ip_address, l.current_url, l.currency_code,
    l.order_qty, l.unit_price, l.sales_amount, rate_to_usd,
    CAST(l.unit_price * rate_to_usd AS DECIMAL(38, 15)) AS unit_price_usd,
    CAST(l.sales_amount * rate_to_usd AS DECIMAL(37, 8)) AS sales_usd_price
FROM collapse_order_lines l LEFT JOIN exchange_rates USING (currency_code)

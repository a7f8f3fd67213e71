-- uses: collapse_order_lines, stg_products, stg_ip_locations
SELECT
    order_id, product_id AS source_product_id, line_count, order_timestamp, currency_code,
    order_qty, unit_price, sales_amount,
    CAST(sales_amount * rate_to_usd AS DECIMAL(37, 8)) AS sales_usd_price,
    EXISTS (FROM stg_products p WHERE p.product_id = l.product_id AND p.product_id <> 'UNKNOWN')
        AS product_known,
    EXISTS (FROM stg_ip_locations i WHERE i.ip_address = l.ip_address) AS location_known
FROM collapse_order_lines l LEFT JOIN exchange_rates USING (currency_code)

-- uses: checkout_lines
SELECT
    order_id, user_id_db, email_address, order_timestamp, store_id, currency, ip_address,
    current_url, device_id, user_agent, resolution, product_id, order_qty, product_price,
    unit_price, product_currency, currency_code, cart_index, raw_product_currency,
    price AS raw_price
FROM checkout_lines

-- uses: checkout_lines
SELECT
    event_id, cart_index, order_id, product_id, order_qty, product_price, product_currency,
    concat_ws(
        ',',
        if(order_id IS NULL, 'no_order_id', NULL),
        if(order_timestamp IS NULL, 'no_timestamp', NULL),
        if(product_id IS NULL, 'no_product_id', NULL),
        if(order_qty > 0, NULL, 'bad_quantity'),
        if(unit_price IS NULL, 'no_price', NULL),
        if(currency_code IS NULL, 'no_currency', NULL)
    ) AS reasons
FROM checkout_lines
WHERE reasons <> ''

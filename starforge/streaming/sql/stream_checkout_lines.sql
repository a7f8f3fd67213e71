-- uses: checkout_lines
SELECT
    event_id, cart_index, order_id, order_timestamp, store_id, product_id, order_qty, unit_price,
    currency_code
FROM checkout_lines

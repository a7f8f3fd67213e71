-- uses: cart_items
SELECT
    event_id, order_id, order_timestamp, cart_index, product_id, order_qty, product_price,
    raw_product_currency
FROM cart_items

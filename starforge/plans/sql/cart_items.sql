SELECT
    * EXCLUDE (_id, order_id, cart_products, position, item),
    _id AS event_id,
    regexp_replace(order_id, '\.0$', '') AS order_id,
    CASE WHEN time_stamp BETWEEN -62135596800 AND 253402300799
        THEN make_timestamp(time_stamp * 1000000) END AS order_timestamp,
    position - 1 AS cart_index,
    item.product_id AS product_id,
    item.amount AS order_qty,
    item.price AS product_price,
    item.currency AS raw_product_currency
FROM (
    SELECT *, unnest(cart_products) AS item, generate_subscripts(cart_products, 1) AS position
    FROM raw_events
    WHERE collection = 'checkout_success'
)

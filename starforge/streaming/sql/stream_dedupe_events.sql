SELECT DISTINCT
    _id AS event_id, collection, order_id, time_stamp,
    make_timestamp(epoch_us(received_at)) AS received_at,
    len(cart_products) AS cart_size
FROM raw_events

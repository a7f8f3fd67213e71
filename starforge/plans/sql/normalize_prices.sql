-- uses: checkout_lines
SELECT event_id, cart_index, product_price, price_format, unit_price FROM checkout_lines

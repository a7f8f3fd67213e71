-- uses: checkout_lines
SELECT event_id, cart_index, product_currency, symbol_source, currency_code FROM checkout_lines

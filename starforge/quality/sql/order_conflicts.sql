-- uses: checkout_lines
WITH filled AS (
    SELECT
        order_id, product_id, event_id,
        if(regexp_matches(currency_code, '[^\s\v\x85\pZ]'), currency_code, NULL) AS code,
        if(regexp_matches(store_id, '[^\s\v\x85\pZ]'), store_id, NULL) AS store,
        if(regexp_matches(user_id_db, '[^\s\v\x85\pZ]'), user_id_db, NULL) AS customer
    FROM checkout_lines
)
SELECT
    order_id, product_id,
    count(*) AS line_count,
    count(DISTINCT event_id) AS event_count,
    count(DISTINCT code) AS currency_count,
    count(DISTINCT store) AS store_count,
    count(DISTINCT customer) AS customer_count,
    coalesce(string_agg(DISTINCT code, ',' ORDER BY code), '') AS currency_codes
FROM filled
GROUP BY order_id, product_id
HAVING greatest(currency_count, store_count, customer_count) > 1

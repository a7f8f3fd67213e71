-- uses: cart_items
SELECT DISTINCT CAST(md5_number_lower(store_id) >> 1 AS BIGINT) AS store_key, store_id
FROM cart_items
WHERE regexp_matches(store_id, '[^\s\v\x85\pZ]')

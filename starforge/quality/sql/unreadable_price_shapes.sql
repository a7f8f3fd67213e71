-- uses: checkout_lines
SELECT
    regexp_replace(translate(product_price, '012345678', '999999999'), '\pL+', 'a', 'g')
        AS price_shape,
    product_currency,
    count(*) AS line_count,
    min(product_price) AS example
FROM checkout_lines
WHERE unit_price IS NULL
GROUP BY ALL

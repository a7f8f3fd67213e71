-- uses: checkout_lines
WITH totals AS (
    SELECT
        *,
        count(*) OVER line AS line_count,
        sum(order_qty) OVER line AS quantity,
        sum(CAST(CAST(unit_price AS DECIMAL(30, 2)) * 100 AS HUGEINT)) OVER line AS cents,
        nullif(count(unit_price) OVER line, 0) AS prices,
        sum(CAST(order_qty AS DECIMAL(19, 0)) * unit_price) OVER line AS amount
    FROM checkout_lines
    WINDOW line AS (PARTITION BY order_id, product_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id, product_id
        ORDER BY order_timestamp, user_id_db, store_id, currency_code, ip_address, current_url
    )
)
SELECT
    order_id, product_id, line_count,
    order_timestamp, user_id_db, store_id, currency_code, ip_address, current_url,
    TRY_CAST(quantity AS BIGINT) AS order_qty,
    CAST(
        CAST(sign(cents) * ((abs(cents) * 20000000 + prices) // (2 * prices)) AS DECIMAL(26, 0))
        * 0.000000001 AS DECIMAL(25, 9)
    ) AS unit_price,
    TRY_CAST(amount AS DECIMAL(24, 2)) AS sales_amount
FROM totals

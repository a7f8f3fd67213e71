-- uses: checkout_lines
SELECT
    date_trunc('hour', order_timestamp) AS hour_start,
    currency_code,
    count(*) AS line_count,
    TRY_CAST(sum(order_qty) AS BIGINT) AS order_qty,
    sum(CAST(order_qty AS DECIMAL(19, 0)) * unit_price * rate_to_usd) AS revenue_usd
FROM checkout_lines LEFT JOIN exchange_rates USING (currency_code)
WHERE order_timestamp IS NOT NULL
GROUP BY ALL

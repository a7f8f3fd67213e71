-- uses: checkout_lines
SELECT
    CASE WHEN currency_code IS NOT NULL THEN 'no_rate'
         WHEN product_currency IS NOT NULL THEN 'no_rule'
         ELSE 'no_symbol' END AS problem,
    product_currency,
    currency_code,
    count(*) AS line_count,
    sum(CAST(order_qty AS DECIMAL(19, 0)) * unit_price) AS local_amount
FROM checkout_lines LEFT JOIN exchange_rates USING (currency_code)
WHERE rate_to_usd IS NULL
GROUP BY ALL

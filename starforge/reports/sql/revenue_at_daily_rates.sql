-- uses: fact_sales
WITH rates AS (
    SELECT
        currency_code,
        CAST(try_strptime(trim(rate_date), '%m/%d/%Y') AS DATE) AS rate_day,
        rate_to_usd AS daily_rate
    FROM exchange_rate_history
    WHERE rate_to_usd > 0 AND regexp_full_match(rate_date, ' *\d\d?/\d\d?/\d{4} *')
)
SELECT
    order_id, source_product_id, f.currency_code, rate_day, daily_rate,
    CAST(sales_amount * daily_rate AS DECIMAL(37, 8)) AS daily_usd,
    sales_usd_price AS fixed_usd
FROM fact_sales f
LEFT JOIN rates r ON r.currency_code = f.currency_code AND rate_day <= CAST(order_timestamp AS DATE)
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id, source_product_id ORDER BY rate_day DESC, daily_rate DESC
)

-- uses: fact_sales, revenue_at_daily_rates
SELECT
    CAST(order_timestamp AS DATE) AS order_day,
    count(*) AS row_count,
    count(*) FILTER (restated AND daily_rate IS DISTINCT FROM rate_to_usd) AS restated_rows,
    sum(sales_usd_price) AS revenue_before,
    sum(if(restated, daily_usd, sales_usd_price)) AS revenue_after
FROM (
    SELECT
        f.*, daily_rate, daily_usd, date_key // 100 = 202004 AND daily_rate IS NOT NULL AS restated
    FROM fact_sales f
    JOIN revenue_at_daily_rates d
        ON d.order_id IS NOT DISTINCT FROM f.order_id
        AND d.source_product_id IS NOT DISTINCT FROM f.source_product_id
)
GROUP BY ALL

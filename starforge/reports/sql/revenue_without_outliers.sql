-- uses: mart_sales
SELECT
    full_date,
    sum(sales_usd_price) FILTER (order_qty IS NULL OR order_qty <= 100) AS revenue_usd,
    count(*) FILTER (order_qty > 100) AS outlier_rows,
    sum(sales_usd_price) FILTER (order_qty > 100) AS outlier_usd
FROM mart_sales
GROUP BY ALL

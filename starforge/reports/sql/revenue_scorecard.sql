-- uses: mart_sales
SELECT
    sum(sales_usd_price) AS revenue_usd,
    count(DISTINCT order_id) AS order_count,
    count(*) AS row_count
FROM mart_sales

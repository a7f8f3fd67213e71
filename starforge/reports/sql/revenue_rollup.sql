-- uses: mart_sales
SELECT
    CAST(
        4 - grouping(year_number) - grouping(quarter_number) - grouping(month_number)
        - grouping(category_name) AS INTEGER
    ) AS level,
    year_number, quarter_number, month_number, category_name,
    sum(sales_usd_price) AS revenue_usd,
    count(*) AS row_count,
    count(DISTINCT order_id) AS order_count
FROM mart_sales
GROUP BY ROLLUP (year_number, quarter_number, month_number, category_name)
HAVING count(*) > 0

-- uses: mart_sales
SELECT country_name, sum(sales_usd_price) AS revenue_usd, count(*) AS row_count
FROM mart_sales
GROUP BY ALL

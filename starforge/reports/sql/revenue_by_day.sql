-- uses: mart_sales
SELECT full_date, sum(sales_usd_price) AS revenue_usd, count(*) AS row_count
FROM mart_sales
GROUP BY ALL
ORDER BY full_date NULLS LAST

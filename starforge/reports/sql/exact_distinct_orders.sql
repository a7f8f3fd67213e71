-- uses: mart_sales
SELECT store_id, full_date, month, count(*) AS row_count, count(DISTINCT order_id) AS order_count
FROM (SELECT *, CAST(date_trunc('month', full_date) AS DATE) AS month FROM mart_sales)
WHERE order_id IS NOT NULL AND store_id IS NOT NULL AND full_date IS NOT NULL
GROUP BY GROUPING SETS ((store_id, full_date), (store_id, month), ())

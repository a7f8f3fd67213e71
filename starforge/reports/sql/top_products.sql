-- uses: mart_sales
SELECT
    CAST(row_number() OVER (ORDER BY sum(sales_usd_price) DESC, product_id) AS INTEGER) AS position,
    product_id, product_name, sum(sales_usd_price) AS revenue_usd
FROM mart_sales
WHERE product_id <> 'UNKNOWN' AND sales_usd_price IS NOT NULL
GROUP BY product_id, product_name
QUALIFY position <= 10

-- uses: fact_sales
SELECT currency_code, list(CAST(value AS DOUBLE) ORDER BY value) AS ascending_values
FROM (
    SELECT currency_code, sum(sales_usd_price) AS value FROM fact_sales
    WHERE order_id IS NOT NULL AND sales_usd_price IS NOT NULL GROUP BY currency_code, order_id
)
GROUP BY ALL

-- uses: fact_sales
SELECT
    currency_code, source_product_id,
    count(*) AS row_count,
    TRY_CAST(sum(order_qty) AS BIGINT) AS order_qty,
    sum(sales_usd_price) AS revenue_usd
FROM fact_sales
WHERE order_timestamp >= TIMESTAMP '2020-04-01' AND order_timestamp < TIMESTAMP '2020-05-01'
GROUP BY ALL

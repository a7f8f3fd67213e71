-- uses: fact_sales
SELECT
    source_product_id,
    count(*) AS row_count,
    sum(sales_usd_price) AS revenue_usd,
    min(order_timestamp) AS first_sold,
    max(order_timestamp) AS last_sold,
    EXISTS (FROM product_recrawls WHERE candidate_product_id = source_product_id) AS found_later
FROM fact_sales
WHERE product_key = -1 AND source_product_id IS NOT NULL
GROUP BY source_product_id

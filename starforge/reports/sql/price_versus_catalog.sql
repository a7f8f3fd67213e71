-- uses: fact_sales, product_price_history
SELECT
    product_id,
    count(*) AS row_count,
    sum(sales_usd_price) AS paid_usd,
    sum(order_qty * price) AS list_usd,
    paid_usd / list_usd AS paid_share
FROM fact_sales
JOIN product_price_history
    ON product_id = source_product_id
    AND valid_from <= order_timestamp AND (valid_to IS NULL OR order_timestamp < valid_to)
WHERE order_qty > 0 AND sales_usd_price IS NOT NULL AND isfinite(price) AND price > 0
GROUP BY product_id

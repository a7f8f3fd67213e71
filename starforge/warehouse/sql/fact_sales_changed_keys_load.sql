-- uses: fact_sales
SELECT
    f.order_id, source_product_id, date_key, f.order_timestamp, f.currency_code, f.order_qty,
    f.unit_price, sales_amount, sales_usd_price,
    min(delivery) AS first_load, max(delivery) AS last_load
FROM fact_sales f
JOIN checkout_lines l
    ON l.order_id IS NOT DISTINCT FROM f.order_id
    AND l.product_id IS NOT DISTINCT FROM f.source_product_id
GROUP BY ALL

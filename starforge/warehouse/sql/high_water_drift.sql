-- uses: fact_sales, fact_sales_high_water_load
SELECT
    r.order_id, r.source_product_id,
    if(l.last_load IS NULL, 'missing', 'changed') AS difference,
    l.order_timestamp AS loaded_timestamp, r.order_timestamp AS rebuilt_timestamp,
    l.order_qty AS loaded_qty, r.order_qty AS rebuilt_qty,
    l.sales_usd_price AS loaded_usd, r.sales_usd_price AS rebuilt_usd
FROM fact_sales r
LEFT JOIN fact_sales_high_water_load l
    ON l.order_id IS NOT DISTINCT FROM r.order_id
    AND l.source_product_id IS NOT DISTINCT FROM r.source_product_id
WHERE l.last_load IS NULL
   OR l.order_timestamp IS DISTINCT FROM r.order_timestamp
   OR l.order_qty IS DISTINCT FROM r.order_qty
   OR l.sales_usd_price IS DISTINCT FROM r.sales_usd_price

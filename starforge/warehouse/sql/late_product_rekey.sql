-- uses: fact_sales, catalog_upsert
SELECT
    order_id, source_product_id, CAST(md5_number_lower(product_id) >> 1 AS BIGINT) AS product_key,
    product_name, category_name, order_timestamp, sales_usd_price
FROM fact_sales f JOIN catalog_upsert ON source_product_id = product_id
WHERE f.product_key = -1 AND action = 'inserted'

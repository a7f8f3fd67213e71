-- uses: dim_product
WITH latest AS (
    SELECT DISTINCT ON (product_id) *
    FROM (
        SELECT
            candidate_product_id AS product_id, -epoch_us(crawled_at) AS age,
            * EXCLUDE (candidate_product_id, crawled_at)
        FROM product_recrawls
        WHERE candidate_product_id <> 'UNKNOWN'
    )
    ORDER BY ALL
), crawled AS (
    SELECT
        CAST(md5_number_lower(product_id) >> 1 AS BIGINT) AS product_key,
        product_id, name AS product_name,
        * EXCLUDE (product_id, age, name, category, store_code) REPLACE (
            coalesce(collection_id, -1) AS collection_id,
            coalesce(attribute_set_id, -1) AS attribute_set_id
        ),
        store_code AS crawl_site_code
    FROM latest
), merged AS (
    SELECT *, 'unchanged' AS action FROM (FROM crawled INTERSECT FROM dim_product)
    UNION ALL
    SELECT *, if(product_id IN (SELECT product_id FROM dim_product), 'updated', 'inserted')
    FROM (FROM crawled EXCEPT FROM dim_product)
    UNION ALL
    SELECT *, 'kept' FROM dim_product ANTI JOIN crawled USING (product_id)
)
SELECT
    product_id, action, product_name, m.category_name, m.collection_id, m.price, m.min_price,
    m.max_price, crawl_site_code, make_timestamp(-age) AS crawled_at
FROM merged m LEFT JOIN latest USING (product_id)

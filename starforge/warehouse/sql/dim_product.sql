-- uses: stg_products
SELECT
    CAST(md5_number_lower(product_id) >> 1 AS BIGINT) AS product_key,
    * EXCLUDE (category, store_code) REPLACE (
        coalesce(collection_id, -1) AS collection_id,
        coalesce(attribute_set_id, -1) AS attribute_set_id
    ),
    store_code AS crawl_site_code
FROM (SELECT DISTINCT ON (product_id) * FROM stg_products ORDER BY ALL)
WHERE product_id <> 'UNKNOWN'
UNION ALL
SELECT
    -1, 'UNKNOWN', 'Unknown Product', 'Undefined', 'Undefined', NULL, 'Undefined', 'Undefined', -1,
    'Undefined', 'Undefined', NULL, NULL, NULL, 'Undefined', -1, 'Undefined'

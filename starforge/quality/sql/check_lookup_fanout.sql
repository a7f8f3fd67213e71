-- uses: stg_products, stg_ip_locations, collapse_order_lines
WITH keys (lookup_name, lookup_key, row_count, variant_count, fact_rows) AS (
    SELECT
        'stg_products', product_id, count(*), count(DISTINCT p),
        (SELECT count(*) FROM collapse_order_lines l WHERE l.product_id = p.product_id)
    FROM stg_products p GROUP BY product_id
    UNION ALL
    SELECT
        'stg_ip_locations', ip_address, count(*), count(DISTINCT i),
        (SELECT count(*) FROM collapse_order_lines l WHERE l.ip_address = i.ip_address)
    FROM stg_ip_locations i GROUP BY ip_address
)
SELECT *, fact_rows * (row_count - 1) AS extra_rows FROM keys WHERE row_count > 1

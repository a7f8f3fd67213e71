SELECT
    candidate_product_id AS product_id, name AS product_name, * EXCLUDE (candidate_product_id, name)
FROM raw_products
WHERE candidate_product_id IS NOT NULL

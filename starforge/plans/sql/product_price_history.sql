WITH seen AS (
    SELECT
        candidate_product_id AS product_id,
        make_timestamp(epoch_us(crawled_at)) AS valid_from,
        max(price) AS price
    FROM product_recrawls
    WHERE candidate_product_id IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT * FROM seen
    QUALIFY [price] IS DISTINCT FROM lag([price]) OVER (PARTITION BY product_id ORDER BY valid_from)
)
SELECT
    product_id, valid_from,
    lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
    price,
    valid_to IS NULL AS is_current
FROM changes

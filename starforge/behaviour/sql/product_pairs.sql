-- uses: cart_items
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS product_orders
    FROM (
        SELECT DISTINCT order_id, product_id
        FROM cart_items
        WHERE regexp_matches(order_id, '[^\s\v\x85\pZ]')
          AND regexp_matches(product_id, '[^\s\v\x85\pZ]')
    )
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS pair_orders,
    a.product_orders AS orders_a,
    b.product_orders AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (orders_a * orders_b) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b
HAVING count(*) >= 3

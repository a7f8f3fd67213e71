-- uses: mart_sales
WITH totals (layer, row_count, order_count, quantity, amount) AS (
    SELECT 'raw', count(*), count(DISTINCT order_id), sum(item.amount), NULL
    FROM (
        SELECT order_id, unnest(cart_products) AS item
        FROM raw_events WHERE collection = 'checkout_success'
    )
    UNION ALL
    SELECT
        'staging', count(*), count(DISTINCT order_id), sum(order_qty),
        sum(CAST(order_qty AS DECIMAL(19, 0)) * unit_price)
    FROM checkout_lines
    UNION ALL
    SELECT 'fact', count(*), count(DISTINCT order_id), sum(order_qty), sum(sales_amount)
    FROM fact_sales
    UNION ALL
    SELECT 'mart', count(*), count(DISTINCT order_id), sum(order_qty), sum(sales_amount)
    FROM mart_sales
)
SELECT
    layer, row_count, order_count,
    TRY_CAST(quantity AS BIGINT) AS total_qty, CAST(amount AS DECIMAL(38, 2)) AS control_amount
FROM totals

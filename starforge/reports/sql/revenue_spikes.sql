-- uses: mart_sales
WITH store_orders AS (
    SELECT store_id, full_date, order_id, sum(sales_usd_price) AS earned, max(order_qty) AS quantity
    FROM mart_sales
    WHERE store_id IS NOT NULL AND full_date IS NOT NULL AND sales_usd_price IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT
        store_id, full_date,
        sum(earned) AS revenue_usd,
        first(order_id ORDER BY earned DESC, order_id) AS top_order_id,
        max(earned) AS top_order_usd,
        max(quantity) AS max_qty
    FROM store_orders
    GROUP BY ALL
), usual AS (
    SELECT store_id, list(revenue_usd ORDER BY revenue_usd)[(count(*) + 1) // 2] AS usual_usd
    FROM days
    GROUP BY store_id
)
SELECT store_id, full_date, revenue_usd, usual_usd, top_order_id, top_order_usd, max_qty
FROM days JOIN usual USING (store_id)
WHERE usual_usd > 0 AND revenue_usd > 5 * usual_usd

-- uses: customer_sales
SELECT
    customer_id,
    min(full_date) AS first_day,
    max(full_date) AS last_day,
    max(max(full_date)) OVER () - max(full_date) AS recency_days,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(sales_usd_price), 0) AS revenue_usd,
    rank() OVER (ORDER BY coalesce(sum(sales_usd_price), 0) DESC) AS revenue_rank
FROM customer_sales
GROUP BY customer_id

-- uses: fact_sales
SELECT
    d.*,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(sales_usd_price), 0) AS revenue_usd
FROM dim_date d LEFT JOIN fact_sales f ON f.date_key = d.date_key
GROUP BY ALL

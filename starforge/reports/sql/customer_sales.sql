-- uses: fact_sales
SELECT customer_id, full_date, order_id, sales_usd_price
FROM fact_sales JOIN customer_versions USING (customer_key) JOIN dim_date USING (date_key)

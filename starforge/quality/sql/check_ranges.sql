-- uses: dim_date, collapse_order_lines
WITH tested (test_name, subject_id, source_product_id, value, in_range) AS (
    SELECT 'fact_sales.order_qty', order_id, product_id, order_qty, order_qty > 0
    FROM collapse_order_lines
    UNION ALL
    SELECT 'fact_exchange_rate.rate_to_usd', currency_code, NULL, rate_to_usd, rate_to_usd > 0
    FROM exchange_rates
    UNION ALL
    SELECT 'dim_date.day_of_week', date_key, NULL, day_of_week, day_of_week BETWEEN 1 AND 7
    FROM dim_date
    UNION ALL
    SELECT 'dim_date.month_number', date_key, NULL, month_number, month_number BETWEEN 1 AND 12
    FROM dim_date
    UNION ALL
    SELECT 'dim_date.quarter_number', date_key, NULL, quarter_number, quarter_number BETWEEN 1 AND 4
    FROM dim_date
)
SELECT test_name, subject_id, source_product_id, CAST(value AS DECIMAL(25, 6)) AS bad_value
FROM tested
WHERE in_range IS NOT TRUE

-- uses: customer_sales
WITH weekly AS (
    SELECT *, min(week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM (SELECT *, full_date - CAST(dayofweek(full_date) AS INTEGER) AS week FROM customer_sales)
), sizes AS (
    SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM weekly GROUP BY ALL
)
SELECT
    cohort_week,
    (week - cohort_week) // 7 AS weeks_later,
    count(DISTINCT customer_id) AS active_customers,
    cohort_size,
    active_customers / cohort_size AS retention,
    sum(sales_usd_price) AS revenue_usd
FROM weekly JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_size

-- uses: mart_sales
WITH daily AS (
    SELECT store_id, full_date AS sold_on, sum(sales_usd_price) AS earned
    FROM mart_sales
    WHERE store_id IS NOT NULL AND full_date IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT list(full_date) AS days
    FROM dim_date
    WHERE full_date BETWEEN (SELECT min(sold_on) FROM daily) AND (SELECT max(sold_on) FROM daily)
)
SELECT
    store_id, full_date,
    coalesce(sum(earned) FILTER (sold_on = full_date), 0) AS revenue_usd,
    coalesce(sum(earned) FILTER (sold_on BETWEEN full_date - 6 AND full_date), 0) AS week_usd,
    coalesce(sum(earned) FILTER (sold_on <= full_date), 0) AS running_usd
FROM (SELECT *, unnest((SELECT days FROM days)) AS full_date FROM daily)
GROUP BY ALL

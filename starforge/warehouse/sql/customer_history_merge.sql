-- uses: dim_customer, versions_by_delivery
WITH presence AS (
    SELECT customer_id, CAST(start_date AS VARCHAR) AS start_date, list(load_no) AS loads
    FROM versions_by_delivery
    GROUP BY ALL
)
SELECT
    customer_id, email_address, start_date, end_date, is_current,
    CASE WHEN customer_key = -1 OR len(loads) = 3 THEN 1
         WHEN list_contains(loads, 2) THEN 2
         ELSE 3 END AS since_load
FROM dim_customer LEFT JOIN presence USING (customer_id, start_date)

-- uses: collapse_order_lines
SELECT
    CAST(order_timestamp AS DATE) AS partition_day,
    count(*) AS row_count,
    min(order_timestamp) AS first_timestamp,
    max(order_timestamp) AS last_timestamp
FROM collapse_order_lines
GROUP BY ALL

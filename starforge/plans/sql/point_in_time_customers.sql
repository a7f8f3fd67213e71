-- uses: collapse_order_lines, customer_versions
SELECT
    order_id, product_id, order_timestamp,
    coalesce(customer_id, 'UNKNOWN') AS customer_id,
    if(customer_id IS NULL, 'UNKNOWN', email_address) AS email_address,
    coalesce(is_current, true) AS is_current,
    coalesce(CAST(start_date AS VARCHAR), '1900-01-01 00:00:00') AS version_start
FROM collapse_order_lines
LEFT JOIN customer_versions
    ON customer_id = user_id_db AND start_date <= order_timestamp AND order_timestamp < end_date

-- uses: customer_versions
SELECT
    customer_id, v.email_address,
    min(order_timestamp) AS first_seen,
    max(order_timestamp) AS last_seen
FROM customer_versions v JOIN cart_items ON user_id_db = customer_id
WHERE is_current
GROUP BY ALL

-- uses: cart_items
WITH groups (candidate, size, has_null) AS (
    SELECT 'event_id+cart_index', count(*), false FROM cart_items GROUP BY event_id, cart_index
    UNION ALL
    SELECT 'event_id+product_id', count(*), product_id IS NULL
    FROM cart_items GROUP BY event_id, product_id
    UNION ALL
    SELECT 'order_id', count(*), order_id IS NULL FROM cart_items GROUP BY order_id
    UNION ALL
    SELECT 'order_id+cart_index', count(*), order_id IS NULL
    FROM cart_items GROUP BY order_id, cart_index
    UNION ALL
    SELECT 'order_id+product_id', count(*), order_id IS NULL OR product_id IS NULL
    FROM cart_items GROUP BY order_id, product_id
)
SELECT
    candidate,
    count(size) AS key_count,
    count(*) FILTER (size > 1) AS repeated_keys,
    CAST(coalesce(sum(size - 1), 0) AS BIGINT) AS surplus_rows,
    coalesce(max(size), 0) AS largest_group,
    CAST(coalesce(sum(size) FILTER (has_null), 0) AS BIGINT) AS null_key_rows
FROM unnest([
    'event_id+cart_index', 'event_id+product_id', 'order_id', 'order_id+cart_index',
    'order_id+product_id'
]) AS candidates (candidate)
LEFT JOIN groups USING (candidate)
GROUP BY candidate

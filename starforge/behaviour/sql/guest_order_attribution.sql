-- uses: identity_members, fact_sales
SELECT
    order_id,
    count(DISTINCT m.identity_id) AS candidate_count,
    min(m.identity_id) AS identity_id,
    arg_min(m.account_count, m.identity_id) AS account_count,
    (SELECT sum(sales_usd_price) FROM fact_sales f WHERE f.order_id = i.order_id) AS revenue_usd
FROM cart_items i
LEFT JOIN event_links USING (event_id)
LEFT JOIN identity_members m USING (node)
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) FILTER (starts_with(node, 'account:')) = 0

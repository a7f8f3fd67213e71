-- uses: build_warehouse, high_water_batches, versions_by_delivery
WITH early_lines AS (
    SELECT * FROM checkout_lines WHERE delivery <= 2
), early_counts (table_name, early_count) AS (
    SELECT 'dim_currency', count(*) FROM dim_currency SEMI JOIN early_lines USING (currency_code)
    UNION ALL
    SELECT 'dim_store', count(*) FROM dim_store SEMI JOIN early_lines USING (store_id)
    UNION ALL
    SELECT 'dim_customer', count(*) + 1 FROM versions_by_delivery WHERE load_no = 2
    UNION ALL
    SELECT 'bridge_store_domain', count(DISTINCT (store_id, domain))
    FROM purchase_hosts SEMI JOIN early_lines USING (event_id)
), sales (run_no, row_count, revenue_usd) AS (
    SELECT 1, count(*), sum(sales_usd_price) FROM high_water_batches WHERE loads = 2 AND load_no = 1
    UNION ALL
    SELECT 2, count(*), sum(sales_usd_price)
    FROM high_water_batches WHERE loads = 2 AND load_no = last_load
)
SELECT run_no, unnest(['fact_sales', 'mart_sales']) AS table_name, row_count, revenue_usd FROM sales
UNION ALL
SELECT unnest([1, 2]), table_name, unnest([coalesce(early_count, row_count), row_count]), NULL
FROM build_warehouse LEFT JOIN early_counts USING (table_name)
WHERE layer = 'core' AND table_name <> 'fact_sales'

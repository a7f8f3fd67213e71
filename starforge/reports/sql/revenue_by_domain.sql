-- uses: fact_sales, bridge_store_domain
WITH links AS (
    SELECT
        domain,
        count(*) OVER (PARTITION BY store_key) AS domains,
        (SELECT coalesce(sum(sales_usd_price), 0) FROM fact_sales WHERE store_key = b.store_key)
            AS earned
    FROM bridge_store_domain b
)
SELECT
    domain, count(*) AS store_count, sum(earned) AS reach_usd, sum(earned / domains) AS shared_usd
FROM links
GROUP BY domain

-- uses: stg_store_hosts, dim_store
WITH RECURSIVE reachable (store_id, other) AS (
    SELECT store_id, store_id FROM dim_store
    UNION
    SELECT r.store_id, b.store_id
    FROM reachable r
    JOIN stg_store_hosts a ON a.store_id = r.other
    JOIN stg_store_hosts b ON b.domain = a.domain
)
SELECT
    r.store_id,
    min(other) AS group_id,
    count(DISTINCT other) AS store_count,
    count(DISTINCT domain) AS domain_count
FROM reachable r LEFT JOIN stg_store_hosts h ON h.store_id = r.other
GROUP BY r.store_id

-- uses: partition_profile
SELECT
    scan,
    count(row_count) AS partition_count,
    CAST(coalesce(sum(row_count), 0) AS BIGINT) AS row_count
FROM unnest(['whole_table', 'pruned']) AS scans (scan)
LEFT JOIN partition_profile
    ON scan = 'whole_table' OR partition_day BETWEEN DATE '2020-04-01' AND DATE '2020-04-30'
GROUP BY scan

WITH arrivals AS (
    SELECT
        CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS received_day,
        CASE WHEN time_stamp BETWEEN -62135596800 AND 253402300799
            THEN CAST(floor(epoch(received_at)) AS BIGINT) - time_stamp END AS delay
    FROM raw_events
    WHERE collection = 'checkout_success'
)
SELECT
    received_day,
    count(*) AS row_count,
    count(*) - count(delay) AS untimed_rows,
    count(*) FILTER (delay > 60) AS over_minute,
    count(*) FILTER (delay > 3600) AS over_hour,
    count(*) FILTER (delay > 86400) AS over_day,
    max(delay) AS max_delay_seconds
FROM arrivals
GROUP BY received_day

-- uses: session_events
SELECT
    device_id,
    make_timestamp(min(time_stamp) * 1000000) AS session_start,
    make_timestamp(max(time_stamp) * 1000000) AS session_end,
    count(*) AS event_count,
    count(*) FILTER (collection = 'checkout_success') AS purchase_count
FROM session_events
GROUP BY device_id, session

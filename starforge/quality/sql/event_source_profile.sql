SELECT
    collection,
    count(*) AS row_count,
    count(DISTINCT _id) AS event_count,
    CAST(coalesce(sum(len(cart_products)), 0) AS BIGINT) AS cart_items,
    count(*) FILTER (regexp_matches(user_id_db, '[^\s\v\x85\pZ]')) AS identified_rows,
    min(time_stamp) AS first_time_stamp,
    max(time_stamp) AS last_time_stamp
FROM raw_events
GROUP BY collection

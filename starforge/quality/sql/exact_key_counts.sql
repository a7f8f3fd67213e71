SELECT column_name, key_value, count(*) AS row_count
FROM raw_events
UNPIVOT INCLUDE NULLS (key_value FOR column_name IN (user_id_db, ip, device_id, store_id))
GROUP BY ALL

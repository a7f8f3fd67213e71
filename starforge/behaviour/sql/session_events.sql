WITH timed AS (
    SELECT DISTINCT _id, device_id, time_stamp, collection
    FROM raw_events
    WHERE regexp_matches(device_id, '[^\s\v\x85\pZ]')
      AND time_stamp BETWEEN -62135596800 AND 253402300799
), pauses AS (
    SELECT
        *, time_stamp - lag(time_stamp) OVER (PARTITION BY device_id ORDER BY time_stamp) AS pause
    FROM timed
)
SELECT
    *, count(*) FILTER (pause > 1800) OVER (PARTITION BY device_id ORDER BY time_stamp) AS session
FROM pauses

WITH checkouts AS (
    SELECT DISTINCT
        _id, store_id, current_url,
        lower(regexp_replace(email_address, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS email,
        split_part(split_part(current_url, '?', 1), '#', 1) AS page
    FROM raw_events
    WHERE collection = 'checkout_success'
)
SELECT
    _id AS event_id, store_id,
    if(contains(replace(lower(page), '%40', '@'), email), NULL, page) AS safe_url
FROM checkouts
WHERE contains(email, '@') AND contains(replace(lower(current_url), '%40', '@'), email)

-- The account, email and device of each event, marked with their sort.
WITH trimmed AS (
    SELECT *, regexp_replace(email_address, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS email
    FROM raw_events
)
SELECT DISTINCT * FROM (
    SELECT _id AS event_id, unnest([
        if(regexp_matches(user_id_db, '[^\s\v\x85\pZ]'), 'account:' || user_id_db, NULL),
        'email:' || lower(nullif(email, '')),
        if(regexp_matches(device_id, '[^\s\v\x85\pZ]'), 'device:' || device_id, NULL)
    ]) AS node
    FROM trimmed
)
WHERE node IS NOT NULL

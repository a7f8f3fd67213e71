-- uses: cart_items
WITH urls AS (
    SELECT
        event_id,
        store_id,
        regexp_replace(current_url, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS url,
        regexp_replace(url, '^([A-Za-z][A-Za-z0-9+.-]*:)?//', '') AS after_scheme,
        regexp_extract(after_scheme, '^[^/?#]*') AS authority,
        regexp_replace(regexp_extract(authority, '[^@]*$'), ':\d*$', '') AS domain
    FROM cart_items
    WHERE regexp_matches(store_id, '[^\s\v\x85\pZ]')
      AND NOT starts_with(current_url, 'file://')
)
SELECT event_id, store_id, domain FROM urls WHERE domain <> ''

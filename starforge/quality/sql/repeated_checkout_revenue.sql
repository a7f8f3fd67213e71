-- uses: checkout_lines
WITH marked AS (
    SELECT
        event_id,
        TRY_CAST(CAST(order_qty AS DECIMAL(19, 0)) * unit_price AS DECIMAL(24, 2)) * rate_to_usd
            AS usd,
        row_number() OVER (PARTITION BY event_id, cart_index) AS copy_no,
        first(event_id) OVER same_order AS first_event,
        CAST(first(order_timestamp) OVER same_order AS DATE) AS order_day
    FROM checkout_lines LEFT JOIN exchange_rates USING (currency_code)
    WINDOW same_order AS (
        PARTITION BY order_id, if(regexp_matches(order_id, '[^\s\v\x85\pZ]'), NULL, event_id)
        ORDER BY order_timestamp, event_id
    )
)
SELECT
    order_day,
    count(DISTINCT first_event) AS order_count,
    sum(usd) AS all_lines_usd,
    sum(usd) FILTER (copy_no = 1) AS distinct_events_usd,
    sum(usd) FILTER (copy_no = 1 AND event_id = first_event) AS first_checkouts_usd
FROM marked
GROUP BY order_day

-- uses: session_events
WITH visits AS (
    SELECT
        CAST(make_timestamp(min(time_stamp) * 1000000) AS DATE) AS session_day,
        min(time_stamp) FILTER (collection = 'view_product') AS viewed_at,
        list(time_stamp) FILTER (collection = 'add_to_cart') AS carts,
        list(time_stamp) FILTER (collection = 'checkout') AS checkouts,
        list(time_stamp) FILTER (collection = 'checkout_success') AS purchases
    FROM session_events
    GROUP BY device_id, session
), with_cart AS (
    SELECT *, list_min([t FOR t IN carts IF t >= viewed_at]) AS carted_at FROM visits
), with_checkout AS (
    SELECT *, list_min([t FOR t IN checkouts IF t >= carted_at]) AS checked_out_at FROM with_cart
), steps AS (
    SELECT *, list_min([t FOR t IN purchases IF t >= checked_out_at]) AS purchased_at
    FROM with_checkout
)
SELECT
    session_day,
    count(*) AS sessions,
    count(viewed_at) AS viewed,
    count(carted_at) AS carted,
    count(checked_out_at) AS checked_out,
    count(purchased_at) AS purchased,
    count(purchases) AS any_purchase
FROM steps
GROUP BY session_day

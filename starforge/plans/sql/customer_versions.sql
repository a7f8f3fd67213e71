-- uses: cart_items
WITH seen AS (
    SELECT user_id_db AS customer_id, order_timestamp AS start_date, max(email_address) AS email
    FROM cart_items
    WHERE regexp_matches(user_id_db, '[^\s\v\x85\pZ]') AND order_timestamp IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT * FROM seen
    QUALIFY [email]
        IS DISTINCT FROM lag([email]) OVER (PARTITION BY customer_id ORDER BY start_date)
)
SELECT
    CAST(md5_number_lower(concat(start_date, customer_id)) >> 1 AS BIGINT) AS customer_key,
    customer_id,
    email AS email_address,
    start_date,
    lead(start_date, 1, TIMESTAMP '9999-12-31') OVER customer AS end_date,
    lead(start_date) OVER customer IS NULL AS is_current
FROM changes
WINDOW customer AS (PARTITION BY customer_id ORDER BY start_date)

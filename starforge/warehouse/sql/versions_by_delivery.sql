-- uses: checkout_lines
-- The starts of the customer versions as they stand after each delivery.
SELECT * FROM (
    SELECT
        load_no, user_id_db AS customer_id, order_timestamp AS start_date,
        max(email_address) AS email
    FROM checkout_lines JOIN (VALUES (1), (2), (3)) AS loads (load_no) ON delivery <= load_no
    WHERE regexp_matches(user_id_db, '[^\s\v\x85\pZ]') AND order_timestamp IS NOT NULL
    GROUP BY ALL
)
QUALIFY [email]
    IS DISTINCT FROM lag([email]) OVER (PARTITION BY load_no, customer_id ORDER BY start_date)

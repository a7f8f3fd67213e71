-- uses: checkout_lines
-- The fact rows that each high-water load writes: for three loads, one after each delivery, and
-- for two loads, the first of which sees two deliveries.
WITH first_load AS (
    SELECT *, 3 AS loads, 1 AS load_no FROM checkout_lines WHERE delivery = 1
    UNION ALL
    SELECT *, 2, 1 FROM checkout_lines WHERE delivery <= 2
), first_mark AS (
    SELECT loads, max(earliest) AS mark
    FROM (VALUES (2), (3)) AS schedules (loads)
    LEFT JOIN (
        SELECT loads, min(order_timestamp) AS earliest
        FROM first_load GROUP BY loads, order_id, product_id
    ) USING (loads)
    GROUP BY loads
), second_load AS (
    SELECT l.*, loads, 2 AS load_no
    FROM checkout_lines l
    JOIN first_mark ON (loads = 2 OR delivery <= 2) AND (mark IS NULL OR order_timestamp >= mark)
), second_mark AS (
    SELECT max(earliest) AS mark
    FROM (
        SELECT min(order_timestamp) AS earliest
        FROM second_load WHERE loads = 3 GROUP BY order_id, product_id
    )
), third_load AS (
    SELECT l.*, 3 AS loads, 3 AS load_no
    FROM checkout_lines l JOIN second_mark ON mark IS NULL OR order_timestamp >= mark
), totals AS (
    SELECT
        loads, load_no, order_id, product_id AS source_product_id,
        min(order_timestamp) AS order_timestamp,
        first(currency_code ORDER BY order_timestamp, user_id_db, store_id, currency_code)
            AS currency_code,
        TRY_CAST(sum(order_qty) AS BIGINT) AS order_qty,
        sum(CAST(CAST(unit_price AS DECIMAL(30, 2)) * 100 AS HUGEINT)) AS cents,
        nullif(count(unit_price), 0) AS prices,
        TRY_CAST(sum(CAST(order_qty AS DECIMAL(19, 0)) * unit_price) AS DECIMAL(24, 2))
            AS sales_amount
    FROM (FROM first_load UNION ALL FROM second_load UNION ALL FROM third_load)
    GROUP BY ALL
)
SELECT
    loads, load_no, order_id, source_product_id,
    if(year(order_timestamp) = 2020, CAST(strftime(order_timestamp, '%Y%m%d') AS BIGINT), -1)
        AS date_key,
    order_timestamp, currency_code, order_qty,
    CAST(
        CAST(sign(cents) * ((abs(cents) * 20000000 + prices) // (2 * prices)) AS DECIMAL(26, 0))
        * 0.000000001 AS DECIMAL(25, 9)
    ) AS unit_price,
    sales_amount,
    CAST(unit_price * rate_to_usd AS DECIMAL(38, 15)) AS unit_price_usd,
    CAST(sales_amount * rate_to_usd AS DECIMAL(37, 8)) AS sales_usd_price,
    min(load_no) OVER fact_row AS first_load,
    max(load_no) OVER fact_row AS last_load
FROM totals LEFT JOIN exchange_rates USING (currency_code)
WINDOW fact_row AS (PARTITION BY loads, order_id, source_product_id)

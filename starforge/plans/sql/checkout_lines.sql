-- uses: cart_items
WITH trimmed AS (
    SELECT
        i.*,
        regexp_replace(i.raw_product_currency, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
            AS item_symbol,
        regexp_replace(u.product_currency, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
            AS url_symbol,
        regexp_replace(i.currency, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS event_symbol,
        regexp_replace(i.product_price, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS price_text
    FROM cart_items i LEFT JOIN url_currency u ON u.current_url = i.current_url
), with_symbol AS (
    SELECT
        *,
        coalesce(nullif(item_symbol, ''), nullif(url_symbol, ''), nullif(event_symbol, ''))
            AS product_currency,
        CASE WHEN item_symbol <> '' THEN 'item'
             WHEN url_symbol <> '' THEN 'url'
             WHEN event_symbol <> '' THEN 'event' END AS symbol_source
    FROM trimmed
), with_format AS (
    SELECT
        *,
        CASE WHEN product_currency = chr(65509)
                  AND regexp_full_match(price_text, '\d{1,3}(,\d{3})+(\.00)?') THEN 'yen'
             WHEN regexp_matches(price_text, '\x{66B}\d\d$') THEN 'arabic'
             WHEN regexp_full_match(price_text, '\d{1,3}(''\d{3})+\.\d\d') THEN 'swiss'
             WHEN regexp_matches(price_text, ',\d\d$') THEN 'comma'
             WHEN regexp_matches(price_text, '\.\d\d$') THEN 'point' END AS price_format
    FROM with_symbol
), notations (price_format, group_mark, decimal_mark) AS (
    VALUES ('yen', ',', '.'), ('arabic', '', chr(1643)), ('swiss', '''', '.'),
           ('comma', '.', ','), ('point', ',', '.')
), rewritten AS (
    SELECT l.*, replace(replace(price_text, group_mark, ''), decimal_mark, '.') AS plain_price
    FROM with_format l LEFT JOIN notations USING (price_format)
)
SELECT
    *,
    ip AS ip_address,
    CASE WHEN regexp_full_match(plain_price, '[+-]?\d*\.?\d*')
        THEN TRY_CAST(plain_price AS DECIMAL(18, 2)) END AS unit_price,
    (
        SELECT first(r.currency_code ORDER BY r.rule_no)
        FROM currency_rules r
        WHERE r.symbol = l.product_currency
          AND (r.url_text IS NULL OR contains(lower(l.current_url), r.url_text))
    ) AS currency_code,
    CASE WHEN received_at < TIMESTAMPTZ '2020-05-01 00:00:00+00' THEN 1
         WHEN received_at < TIMESTAMPTZ '2020-05-20 00:00:00+00' THEN 2
         ELSE 3 END AS delivery
FROM rewritten l

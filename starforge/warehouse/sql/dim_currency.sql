-- uses: checkout_lines
SELECT DISTINCT
    CAST(md5_number_lower(currency_code) >> 1 AS BIGINT) AS currency_key,
    currency_code,
    coalesce(currency_name, 'Undefined') AS currency_name
FROM checkout_lines LEFT JOIN currency_names USING (currency_code)
WHERE regexp_matches(currency_code, '[^\s\v\x85\pZ]')

-- uses: dim_currency, dim_date
SELECT
    CAST(md5_number_lower(currency_code || chr(1) || rate_date) >> 1 AS BIGINT)
        AS exchange_rate_key,
    date_key, currency_key, currency_code, rate_date, rate_to_usd,
    currency_key IS NOT NULL AS currency_known
FROM exchange_rates
LEFT JOIN dim_currency USING (currency_code)
LEFT JOIN dim_date
    ON regexp_full_match(rate_date, ' *\d\d?/\d\d?/\d{4} *')
    AND full_date = try_strptime(trim(rate_date), '%m/%d/%Y')

-- uses: customer_versions
SELECT * REPLACE (CAST(start_date AS VARCHAR) AS start_date, CAST(end_date AS VARCHAR) AS end_date)
FROM customer_versions
UNION ALL
SELECT -1, 'UNKNOWN', 'UNKNOWN', '1900-01-01 00:00:00', '9999-12-31 00:00:00', true

SELECT
    CAST(strftime(day, '%Y%m%d') AS BIGINT) AS date_key,
    CAST(day AS DATE) AS full_date,
    dayofweek(day) + 1 AS day_of_week,
    dayname(day) AS day_name,
    dayofmonth(day) AS day_of_month,
    dayofyear(day) AS day_of_year,
    CAST(strftime(day, '%U') AS BIGINT) AS week_of_year,
    month(day) AS month_number,
    monthname(day) AS month_name,
    quarter(day) AS quarter_number,
    year(day) AS year_number,
    isodow(day) >= 6 AS is_weekend
FROM range(DATE '2020-01-01', DATE '2021-01-01', INTERVAL 1 DAY) AS days (day)

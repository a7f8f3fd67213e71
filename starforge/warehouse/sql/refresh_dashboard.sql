-- uses: revenue_scorecard, revenue_by_currency, revenue_by_country, revenue_by_day, top_products
SELECT 'revenue_by_currency' AS tile, currency_code AS label, revenue_usd AS amount
FROM revenue_by_currency
UNION ALL SELECT 'revenue_by_country', country_name, revenue_usd FROM revenue_by_country
UNION ALL SELECT 'revenue_by_day', CAST(full_date AS VARCHAR), revenue_usd FROM revenue_by_day
UNION ALL SELECT 'top_products', product_id, revenue_usd FROM top_products
UNION ALL SELECT 'total_revenue', NULL, revenue_usd FROM revenue_scorecard
UNION ALL SELECT 'total_orders', NULL, CAST(order_count AS DECIMAL(38, 8)) FROM revenue_scorecard

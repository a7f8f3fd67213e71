-- uses: checkout_lines
WITH proposals AS (
    SELECT current_url, item_symbol AS proposed_symbol
    FROM checkout_lines
    WHERE item_symbol <> ''
    GROUP BY current_url, item_symbol
    QUALIFY row_number() OVER (PARTITION BY current_url ORDER BY count(*) DESC, item_symbol) = 1
)
SELECT
    current_url, proposed_symbol,
    count(*) FILTER (item_symbol = proposed_symbol) AS supporting_lines,
    count(*) FILTER (item_symbol NOT IN ('', proposed_symbol)) AS other_lines,
    count(*) FILTER (coalesce(item_symbol, '') = '') AS blank_lines,
    CASE WHEN current_url NOT IN (SELECT current_url FROM url_currency) THEN 'new'
         WHEN url_symbol = proposed_symbol THEN 'agrees'
         ELSE 'differs' END AS status
FROM checkout_lines JOIN proposals USING (current_url)
GROUP BY current_url, proposed_symbol, url_symbol

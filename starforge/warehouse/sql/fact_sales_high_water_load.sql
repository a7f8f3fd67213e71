-- uses: high_water_batches
SELECT * EXCLUDE (loads, load_no, unit_price_usd)
FROM high_water_batches
WHERE loads = 3 AND load_no = last_load

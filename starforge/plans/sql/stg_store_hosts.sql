-- uses: purchase_hosts
SELECT DISTINCT store_id, domain FROM purchase_hosts

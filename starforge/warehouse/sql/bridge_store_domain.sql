-- uses: stg_store_hosts, dim_store
SELECT store_key, store_id, domain FROM stg_store_hosts JOIN dim_store USING (store_id)

-- uses: orphan_store_transactions, bronze_stores
WITH stores AS (FROM bronze_stores)
SELECT
    transaction_id,
    orphan.store_id,
    CASE WHEN released.store_id IS NULL THEN 'held' ELSE 'released' END AS status,
    released.transaction_date,
    released.customer_id,
    released.net_amount
FROM orphan_store_transactions AS orphan LEFT JOIN (${silver_transactions}) AS released USING (transaction_id)

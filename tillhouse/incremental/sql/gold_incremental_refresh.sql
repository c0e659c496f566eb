-- uses: history_and_batch, silver_transactions, silver_incremental_merge
WITH pos_transactions AS (FROM history_and_batch),
touched AS (
    SELECT transaction_date AS day
    FROM (FROM silver_transactions UNION ALL FROM silver_incremental_merge)
    SEMI JOIN bronze_transactions USING (transaction_id)
)
SELECT *, EXISTS (FROM touched WHERE day IS NOT DISTINCT FROM transaction_date) AS refreshed
FROM (${gold_daily_store_sales})

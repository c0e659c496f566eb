-- uses: silver_quarantine
WITH mends AS (
    SELECT *
    FROM quarantine_mends
    QUALIFY row_number() OVER (PARTITION BY transaction_id, ingestion_ts ORDER BY mended_ts DESC, mend_id DESC) = 1
), judged AS (
    SELECT
        held.transaction_id,
        held.source_file,
        held.ingestion_date,
        mends.* EXCLUDE (transaction_id),
        CASE
            WHEN mend_id IS NULL THEN 'unmended'
            WHEN coalesce(mends.quantity, 0) <= 0 OR mends.store_id IS NULL OR mends.product_id IS NULL
                THEN 'still_invalid'
            WHEN mends.store_id IN (SELECT store_id FROM stores) THEN 'released'
            ELSE 'unknown_store'
        END AS status
    FROM silver_quarantine AS held
    LEFT JOIN mends ON held.transaction_id = mends.transaction_id AND held.ingestion_ts = mends.ingestion_ts
), released AS (
    WITH pos_transactions AS (FROM judged)
    FROM (${clean_sales})
)
SELECT
    transaction_id,
    judged.source_file,
    judged.status,
    judged.mend_id,
    judged.mended_by,
    judged.mended_ts,
    released.store_id,
    released.product_id,
    released.quantity,
    released.unit_price,
    released.customer_id,
    released.net_amount::DOUBLE AS net_amount,
    released.transaction_date
FROM judged LEFT JOIN released USING (transaction_id)

-- uses: latest_versions
SELECT *, 'invalid_quantity_or_null_key' AS rejection_reason
FROM (
    SELECT * FROM latest_versions WHERE coalesce(quantity, 0) <= 0 OR store_id IS NULL OR product_id IS NULL
    UNION ALL
    SELECT * FROM pos_transactions WHERE transaction_id IS NULL
)

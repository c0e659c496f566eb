-- uses: clean_sales, silver_quarantine, orphan_store_transactions
SELECT
    source_file,
    count(*) AS raw_count,
    (SELECT count(*) FROM clean_sales WHERE source_file = delivered.source_file) AS clean_count,
    (SELECT count(*) FROM silver_quarantine WHERE source_file = delivered.source_file) AS quarantined_count,
    (SELECT count(*) FROM orphan_store_transactions WHERE source_file = delivered.source_file) AS orphan_count,
    count(transaction_id) - (SELECT count(*) FROM latest_versions WHERE source_file = delivered.source_file)
        AS duplicate_count
FROM pos_transactions AS delivered
GROUP BY source_file

-- uses: clean_sales, silver_quarantine, orphan_store_transactions, silver_products, silver_stores
SELECT
    (SELECT count(*) FROM pos_transactions) AS raw_count,
    count(*) AS clean_count,
    (SELECT count(*) FROM silver_quarantine) AS quarantined_count,
    (SELECT count(transaction_id) - count(DISTINCT transaction_id) FROM pos_transactions) AS duplicate_count,
    (SELECT count(*) FROM orphan_store_transactions) AS orphan_count,
    count(*) - count(net_amount) AS null_net_count,
    count(*) - count(transaction_date) AS null_date_count,
    (SELECT count(*) FROM silver_products) AS product_count,
    (SELECT count(*) FROM silver_stores) AS store_count
FROM clean_sales

-- uses: bronze_transactions, bronze_products, bronze_stores
SELECT
    'transactions' AS table_name,
    count(*) AS row_count,
    count(*) - count(transaction_id) AS null_ids,
    count(DISTINCT transaction_id) AS distinct_ids
FROM bronze_transactions
UNION ALL
SELECT 'products', count(*), count(*) - count(product_id), count(DISTINCT product_id) FROM bronze_products
UNION ALL
SELECT 'stores', count(*), count(*) - count(store_id), count(DISTINCT store_id) FROM bronze_stores

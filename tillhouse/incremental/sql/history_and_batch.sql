-- uses: bronze_transactions
SELECT * FROM pos_transactions
UNION ALL
SELECT * FROM bronze_transactions

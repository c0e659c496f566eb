SELECT 'transactions' AS feed, file_path, strlen(content) AS byte_count FROM pos_files
UNION ALL
SELECT 'products', file_path, strlen(content) FROM product_files
UNION ALL
SELECT 'stores', file_path, strlen(content) FROM store_files

-- uses: clean_sales
SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_id, transaction_ts) AS basket, product_id
FROM clean_sales
WHERE transaction_ts IS NOT NULL AND customer_id <> 'GUEST'

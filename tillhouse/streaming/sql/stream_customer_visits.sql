-- uses: sale_times
WITH purchases AS (
    SELECT
        customer_id,
        store_id,
        transaction_id,
        sale_time,
        sale_time > lag(sale_time) OVER (PARTITION BY customer_id, store_id ORDER BY sale_time) + INTERVAL 30 MINUTE
            AS after_pause
    FROM pos_transactions JOIN sale_times USING (transaction_ts)
    WHERE transaction_id IS NOT NULL AND store_id IS NOT NULL AND customer_id <> 'GUEST'
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id, store_id ORDER BY sale_time) AS visit
    FROM purchases
)
SELECT
    customer_id,
    store_id,
    timezone('UTC', min(sale_time)) AS visit_start,
    timezone('UTC', max(sale_time)) AS visit_end,
    count(DISTINCT transaction_id) AS transaction_count
FROM numbered
GROUP BY customer_id, store_id, visit

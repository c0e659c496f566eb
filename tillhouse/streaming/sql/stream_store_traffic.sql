-- uses: sale_times
WITH periods AS (
    SELECT store_id, transaction_id, time_bucket(INTERVAL 30 MINUTE, sale_time) - to_minutes(unnest([0, 30])) AS start
    FROM pos_transactions JOIN sale_times USING (transaction_ts)
    WHERE store_id IS NOT NULL AND transaction_id IS NOT NULL
)
SELECT
    store_id,
    timezone('UTC', start) AS window_start,
    timezone('UTC', start + INTERVAL 1 HOUR) AS window_end,
    count(DISTINCT transaction_id) AS transaction_count
FROM periods
GROUP BY ALL

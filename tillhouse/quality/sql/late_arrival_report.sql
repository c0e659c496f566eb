-- uses: clean_sales
WITH first_loads AS (
    SELECT transaction_id, make_timestamp(epoch_us(min(ingestion_ts)))::DATE AS first_load
    FROM pos_transactions
    GROUP BY transaction_id
),
delays AS (
    SELECT
        store_id,
        net_amount,
        (first_load - transaction_date)::INTEGER AS delay,
        100 * row_number() OVER (PARTITION BY store_id ORDER BY delay)
            >= 99 * count(*) OVER (PARTITION BY store_id) AS high
    FROM clean_sales JOIN first_loads USING (transaction_id)
    WHERE transaction_date IS NOT NULL
)
SELECT
    store_id,
    count(*) AS transaction_count,
    count(*) FILTER (delay > 1) AS late_count,
    count(*) FILTER (delay < 0) AS future_count,
    min(delay) FILTER (high) AS p99_delay_days,
    max(delay) AS max_delay_days,
    coalesce(sum(net_amount) FILTER (delay > 1), 0)::DOUBLE AS late_revenue
FROM delays
GROUP BY store_id

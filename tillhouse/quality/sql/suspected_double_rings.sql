-- uses: silver_transactions
SELECT
    transaction_id,
    lag(transaction_id) OVER alike AS previous_transaction_id,
    store_id,
    (epoch_us(transaction_ts) - epoch_us(lag(transaction_ts) OVER alike)) / 1e6 AS gap_seconds,
    net_amount
FROM silver_transactions
WHERE transaction_ts IS NOT NULL
WINDOW alike AS (
    PARTITION BY store_id, customer_id, product_id, quantity, unit_price, discount_pct
    ORDER BY transaction_ts, transaction_id
)
QUALIFY gap_seconds <= 60

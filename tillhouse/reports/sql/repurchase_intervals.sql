-- uses: clean_sales
WITH days AS (
    SELECT
        customer_id,
        transaction_date,
        transaction_date - lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date) AS gap
    FROM clean_sales
    WHERE transaction_date < DATE '2026-01-01' AND customer_id <> 'GUEST'
    GROUP BY customer_id, transaction_date
)
SELECT
    customer_id,
    count(*)::INTEGER AS purchase_days,
    median(gap::DOUBLE) AS median_gap_days,
    max(gap)::INTEGER AS max_gap_days,
    (DATE '2026-01-01' - max(transaction_date))::INTEGER AS days_since_last,
    days_since_last > 3 * median_gap_days AS overdue
FROM days
GROUP BY customer_id
HAVING count(*) >= 2

-- uses: described_sales
WITH days AS (
    SELECT transaction_date, sales_month, store_id, region, coalesce(sum(net_amount), 0) AS amount
    FROM described_sales
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    today.transaction_date,
    store_id,
    today.region,
    (sum(earlier.amount) FILTER (today.transaction_date - earlier.transaction_date < 7))::DOUBLE AS revenue_7d,
    (sum(earlier.amount) FILTER (today.transaction_date - earlier.transaction_date < 28))::DOUBLE AS revenue_28d,
    (sum(earlier.amount) FILTER (earlier.sales_month = today.sales_month))::DOUBLE AS revenue_mtd,
    (rank() OVER (PARTITION BY today.transaction_date, today.region ORDER BY revenue_28d DESC))::INTEGER AS region_rank
FROM days AS today JOIN days AS earlier USING (store_id)
WHERE today.transaction_date - earlier.transaction_date BETWEEN 0 AND 30
GROUP BY today.transaction_date, store_id, today.region

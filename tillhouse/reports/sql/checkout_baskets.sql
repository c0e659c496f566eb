-- uses: described_sales
WITH baskets AS (
    SELECT sales_month, store_id, count(DISTINCT product_id) AS size, coalesce(sum(net_amount), 0) AS amount
    FROM described_sales
    WHERE transaction_ts IS NOT NULL AND customer_id <> 'GUEST'
    GROUP BY sales_month, store_id, customer_id, transaction_ts
)
SELECT
    sales_month,
    store_id,
    count(*) AS basket_count,
    avg(size) AS avg_products,
    avg(amount)::DOUBLE AS avg_value,
    median(amount::DOUBLE) AS median_value
FROM baskets
GROUP BY ALL

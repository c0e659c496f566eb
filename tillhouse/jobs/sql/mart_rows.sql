-- uses: described_sales
-- The rows of all four marts under common names, with money in exact cents.
SELECT
    'daily_store_sales' AS mart,
    transaction_date,
    store_id AS entity,
    count(*) AS transaction_count,
    sum(quantity)::BIGINT AS units_sold,
    sum(net_amount) AS net_revenue,
    (
        sign(net_revenue)
        * (((abs(net_revenue) * 200)::HUGEINT + count(net_amount)) // (2 * nullif(count(net_amount), 0)))
    )::DECIMAL(30, 0) * 0.01 AS avg_order_value,
    count(DISTINCT customer_id) AS unique_customers
FROM described_sales
GROUP BY transaction_date, store_id
UNION ALL BY NAME
SELECT
    'category_performance' AS mart,
    transaction_date,
    category AS entity,
    sum(quantity)::BIGINT AS units_sold,
    sum(net_amount) AS net_revenue
FROM described_sales
GROUP BY transaction_date, category
UNION ALL BY NAME
SELECT
    'region_performance' AS mart,
    transaction_date,
    region AS entity,
    count(*) AS transaction_count,
    sum(net_amount) AS net_revenue
FROM described_sales
GROUP BY transaction_date, region
UNION ALL BY NAME
SELECT
    'customer_summary' AS mart,
    customer_id AS entity,
    count(*) AS transaction_count,
    sum(net_amount) AS net_revenue,
    min(transaction_date) AS first_purchase_date,
    max(transaction_date) AS last_purchase_date
FROM described_sales
WHERE customer_id <> 'GUEST'
GROUP BY customer_id

-- uses: mart_rows, serving_violations
SELECT
    mart,
    transaction_date,
    entity,
    try_cast(transaction_count AS INTEGER) AS transaction_count,
    try_cast(units_sold AS INTEGER) AS units_sold,
    try_cast(net_revenue AS DECIMAL(14, 2)) AS net_revenue,
    try_cast(avg_order_value AS DECIMAL(10, 2)) AS avg_order_value,
    try_cast(unique_customers AS INTEGER) AS unique_customers,
    first_purchase_date,
    last_purchase_date
FROM mart_rows
ANTI JOIN serving_violations AS refused
    ON refused.mart = mart_rows.mart
    AND refused.transaction_date IS NOT DISTINCT FROM mart_rows.transaction_date
    AND refused.entity IS NOT DISTINCT FROM mart_rows.entity

-- uses: clean_sales
SELECT
    transaction_date,
    store_id,
    count(*) AS transaction_count,
    sum(quantity)::BIGINT AS units_sold,
    sum(net_amount)::DOUBLE AS net_revenue,
    avg(net_amount)::DOUBLE AS avg_order_value,
    count(DISTINCT customer_id) AS unique_customers
FROM clean_sales
GROUP BY ALL

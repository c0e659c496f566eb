-- uses: clean_sales
SELECT
    customer_id,
    count(*) AS lifetime_orders,
    sum(net_amount)::DOUBLE AS lifetime_value,
    max(transaction_date) AS last_purchase_date,
    min(transaction_date) AS first_purchase_date
FROM clean_sales
WHERE customer_id <> 'GUEST'
GROUP BY ALL

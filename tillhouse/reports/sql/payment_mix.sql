-- uses: described_sales
SELECT
    sales_month,
    store_id,
    coalesce(nullif(upper(trim(payment_method, ' ')), ''), 'UNKNOWN') AS method,
    count(*) AS transaction_count,
    coalesce(sum(net_amount), 0)::DOUBLE AS net_revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY sales_month, store_id) AS transaction_share
FROM described_sales
WHERE sales_month IS NOT NULL
GROUP BY sales_month, store_id, method

-- uses: described_sales
SELECT
    customer_id,
    sales_month,
    coalesce(sum(net_amount), 0) AS amount,
    min(sales_month) OVER (PARTITION BY customer_id) AS cohort_month
FROM described_sales
WHERE sales_month IS NOT NULL AND customer_id <> 'GUEST'
GROUP BY customer_id, sales_month

-- uses: customer_months
WITH sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM customer_months GROUP BY ALL)
SELECT
    cohort_month,
    date_diff('month', cohort_month, sales_month)::INTEGER AS months_since,
    cohort_size,
    count(*) AS active_customers,
    count(*) / cohort_size AS retention,
    sum(amount)::DOUBLE AS revenue,
    (sum(sum(amount)) OVER (PARTITION BY cohort_month ORDER BY sales_month))::DOUBLE / cohort_size AS value_per_customer
FROM customer_months JOIN sizes USING (cohort_month)
GROUP BY cohort_month, sales_month, cohort_size

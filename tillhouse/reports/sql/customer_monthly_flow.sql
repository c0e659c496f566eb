-- uses: customer_months
WITH carried AS (
    SELECT customer_id, (sales_month + INTERVAL 1 MONTH)::DATE AS sales_month, true AS was_active FROM customer_months
)
SELECT
    sales_month,
    count(cohort_month) AS active_customers,
    count(*) FILTER (cohort_month = sales_month) AS new_customers,
    count(cohort_month) FILTER (was_active) AS retained_customers,
    active_customers - new_customers - retained_customers AS returned_customers,
    count(*) FILTER (cohort_month IS NULL) AS lapsed_customers
FROM customer_months FULL JOIN carried USING (customer_id, sales_month)
GROUP BY sales_month

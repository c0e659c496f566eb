-- uses: clean_sales
WITH customers AS (
    SELECT
        customer_id,
        (DATE '2026-01-01' - max(transaction_date))::INTEGER AS recency_days,
        count(*) AS frequency,
        coalesce(sum(net_amount), 0)::DOUBLE AS monetary
    FROM clean_sales
    WHERE transaction_date < DATE '2026-01-01' AND customer_id <> 'GUEST'
    GROUP BY customer_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score,
    concat(r_score, f_score, m_score) AS segment
FROM customers

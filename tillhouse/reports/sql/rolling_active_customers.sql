-- uses: described_sales
WITH looked_back AS (
    SELECT customer_id, region, transaction_date AS bought, unnest(range(30))::INTEGER AS age
    FROM described_sales
    WHERE transaction_date IS NOT NULL AND customer_id <> 'GUEST'
)
SELECT
    bought + age AS transaction_date,
    region,
    count(DISTINCT customer_id) FILTER (age < 1) AS active_1d,
    count(DISTINCT customer_id) FILTER (age < 7) AS active_7d,
    count(DISTINCT customer_id) AS active_30d
FROM looked_back
GROUP BY ALL
HAVING min(age) = 0

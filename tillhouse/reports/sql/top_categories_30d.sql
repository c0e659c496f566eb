-- uses: described_sales
SELECT
    category,
    sum(net_amount)::DOUBLE AS revenue,
    (row_number() OVER (ORDER BY sum(net_amount) DESC NULLS LAST, category))::INTEGER AS position
FROM described_sales
WHERE transaction_date >= DATE '2026-01-01' - 30 AND category IS NOT NULL
GROUP BY category
QUALIFY position <= 5

-- uses: clean_sales, silver_stores
WITH expected AS (
    SELECT store_id, opened_date, DATE '2025-01-01' + unnest(range(365))::INTEGER AS transaction_date
    FROM silver_stores
    WHERE store_id IS NOT NULL
),
missing AS (
    SELECT *, transaction_date - (row_number() OVER (PARTITION BY store_id ORDER BY transaction_date))::INTEGER AS run
    FROM expected ANTI JOIN clean_sales USING (store_id, transaction_date)
    WHERE (transaction_date < try_cast(regexp_extract(opened_date, '^\d{4}-\d\d-\d\d$') AS DATE)) IS NOT TRUE
)
SELECT
    store_id,
    min(transaction_date) AS gap_start,
    max(transaction_date) AS gap_end,
    count(*)::INTEGER AS gap_days,
    gap_end = DATE '2025-12-31' AS ongoing
FROM missing
GROUP BY store_id, run

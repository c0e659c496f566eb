-- uses: gold_category_performance
WITH early_sales AS (FROM pos_transactions WHERE ingestion_ts < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
early_products AS (FROM products WHERE ingestion_ts < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
early_stores AS (FROM stores WHERE ingestion_ts < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
published AS (
    WITH pos_transactions AS (FROM early_sales), products AS (FROM early_products), stores AS (FROM early_stores)
    FROM (${gold_category_performance})
)
SELECT * FROM published WHERE (transaction_date BETWEEN DATE '2025-06-01' AND DATE '2025-07-15') IS NOT TRUE
UNION ALL
SELECT * FROM gold_category_performance WHERE transaction_date BETWEEN DATE '2025-06-01' AND DATE '2025-07-15'

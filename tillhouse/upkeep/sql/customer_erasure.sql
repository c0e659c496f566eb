-- uses: clean_sales, silver_quarantine, orphan_store_transactions
WITH customers AS (
    SELECT customer_id, max(ingestion_ts) < TIMESTAMPTZ '2025-07-01 00:00:00+00' AS expired
    FROM pos_transactions
    WHERE customer_id != 'GUEST'
    GROUP BY customer_id
), named AS (
    SELECT 'pos_transactions' AS table_name, customer_id FROM pos_transactions
    UNION ALL SELECT 'silver_transactions', customer_id FROM clean_sales
    UNION ALL SELECT 'silver_quarantine', customer_id FROM silver_quarantine
    UNION ALL SELECT 'orphan_store_transactions', customer_id FROM orphan_store_transactions
    UNION ALL SELECT DISTINCT 'gold_customer_summary', customer_id FROM clean_sales WHERE customer_id != 'GUEST'
), store_days AS (
    SELECT count(DISTINCT customer_id) AS before, count(DISTINCT if(expired, 'GUEST', customer_id)) AS after
    FROM clean_sales LEFT JOIN customers USING (customer_id)
    GROUP BY transaction_date, store_id
)
SELECT
    names.table_name,
    count(named.table_name) - count(*) FILTER (expired AND names.table_name = 'gold_customer_summary') AS row_count,
    count(*) FILTER (expired) AS changed_rows,
    count(DISTINCT customer_id) FILTER (NOT expired) AS customer_count
FROM unnest([
    'pos_transactions', 'silver_transactions', 'silver_quarantine', 'orphan_store_transactions', 'gold_customer_summary'
]) AS names (table_name)
LEFT JOIN named ON named.table_name = names.table_name
LEFT JOIN customers USING (customer_id)
GROUP BY names.table_name
UNION ALL
SELECT 'gold_daily_store_sales', count(*), count(*) FILTER (before != after), coalesce(sum(after), 0)::BIGINT
FROM store_days

-- uses: gold_daily_store_sales
SELECT run_date, run_date - 1 AS checked_date, count(store_id) AS row_count, row_count > 0 AS passed
FROM (SELECT DATE '2025-12-27' + range::INTEGER AS run_date FROM range(8))
LEFT JOIN gold_daily_store_sales ON transaction_date = run_date - 1
GROUP BY run_date

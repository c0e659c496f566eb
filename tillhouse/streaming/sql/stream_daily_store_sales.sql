-- uses: gold_daily_store_sales
SELECT * FROM gold_daily_store_sales

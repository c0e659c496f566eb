-- uses: clean_sales, silver_products, silver_stores
SELECT clean_sales.*, category, region, date_trunc('month', transaction_date)::DATE AS sales_month
FROM clean_sales LEFT JOIN silver_products USING (product_id) LEFT JOIN silver_stores USING (store_id)

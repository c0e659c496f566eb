-- uses: mart_rows
SELECT names.mart, count(mart_rows.mart) AS row_count, coalesce(sum(net_revenue), 0)::DOUBLE AS total_revenue
FROM unnest(['daily_store_sales', 'category_performance', 'customer_summary', 'region_performance']) AS names (mart)
LEFT JOIN mart_rows ON mart_rows.mart = names.mart
GROUP BY names.mart

-- uses: clean_sales, serving_load
WITH days AS (
    SELECT
        unnest(['daily_store_sales', 'category_performance', 'region_performance']) AS mart,
        transaction_date,
        coalesce(sum(net_amount), 0)::DECIMAL(20, 2) AS silver_revenue
    FROM clean_sales
    GROUP BY transaction_date
)
SELECT
    mart,
    transaction_date,
    silver_revenue,
    coalesce(sum(net_revenue), 0)::DECIMAL(20, 2) AS served_revenue,
    count(entity) AS served_rows,
    (silver_revenue - served_revenue)::DECIMAL(20, 2) AS missing_revenue,
    missing_revenue = 0 AS balanced
FROM days LEFT JOIN serving_load USING (mart, transaction_date)
GROUP BY mart, transaction_date, silver_revenue

-- uses: mart_rows
WITH tables (mart, entity_column, max_length, count_column, revenue_column) AS (
    VALUES
        ('daily_store_sales', 'store_id', 10, 'transaction_count', 'net_revenue'),
        ('category_performance', 'category', 50, 'transaction_count', 'net_revenue'),
        ('customer_summary', 'customer_id', 20, 'lifetime_orders', 'lifetime_value'),
        ('region_performance', 'region', 20, 'transaction_count', 'net_revenue')
)
SELECT mart, transaction_date, entity, column_name, violation
FROM mart_rows JOIN tables USING (mart), LATERAL (
    VALUES
        ('transaction_date', 'null_key', transaction_date IS NULL AND mart <> 'customer_summary'),
        (entity_column, 'null_key', entity IS NULL),
        (entity_column, 'too_long', length(entity) > max_length),
        (count_column, 'out_of_range', transaction_count > 2147483647),
        ('units_sold', 'out_of_range', units_sold > 2147483647),
        ('unique_customers', 'out_of_range', unique_customers > 2147483647),
        (revenue_column, 'out_of_range', abs(net_revenue) >= 1000000000000),
        ('avg_order_value', 'out_of_range', abs(avg_order_value) >= 100000000)
) AS checks (column_name, violation, broken)
WHERE broken

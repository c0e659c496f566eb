-- uses: described_sales
SELECT
    grouping(sales_month) = 1 AS all_months,
    grouping(region) = 1 AS all_regions,
    grouping(category) = 1 AS all_categories,
    sales_month,
    region,
    category,
    count(*) AS transaction_count,
    sum(quantity)::BIGINT AS units_sold,
    sum(net_amount)::DOUBLE AS net_revenue,
    count(DISTINCT customer_id) AS unique_customers
FROM described_sales
GROUP BY CUBE (sales_month, region, category)
HAVING count(*) > 0

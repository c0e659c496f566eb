-- uses: described_sales
SELECT
    sales_month,
    region,
    (row_number() OVER (
        PARTITION BY sales_month, region ORDER BY coalesce(sum(net_amount), 0) DESC, product_id
    ))::INTEGER AS position,
    product_id,
    coalesce(sum(net_amount), 0)::DOUBLE AS revenue,
    sum(quantity)::BIGINT AS units_sold
FROM described_sales
WHERE sales_month IS NOT NULL
GROUP BY sales_month, region, product_id
QUALIFY position <= 10

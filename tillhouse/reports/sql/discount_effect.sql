-- uses: described_sales
SELECT
    category,
    count(*) AS transaction_count,
    count(*) FILTER (discount_pct > 0) AS discounted_count,
    sum(gross_amount) AS gross_revenue,
    sum(gross_amount * discount_pct / 100) AS discount_cost,
    CASE WHEN count(DISTINCT discount_pct) > 1 THEN regr_slope(quantity, discount_pct) END AS units_per_point,
    CASE WHEN count(DISTINCT discount_pct) > 1 THEN regr_intercept(quantity, discount_pct) END AS base_units
FROM described_sales
WHERE net_amount IS NOT NULL AND discount_pct BETWEEN 0 AND 100
GROUP BY category

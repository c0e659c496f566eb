-- uses: described_sales
WITH months AS (
    SELECT
        sales_month,
        category,
        coalesce(sum(net_amount), 0) AS amount,
        sum(amount) OVER (PARTITION BY sales_month) AS whole
    FROM described_sales
    WHERE sales_month IS NOT NULL
    GROUP BY sales_month, category
)
SELECT
    this.sales_month,
    this.category,
    this.amount::DOUBLE AS revenue,
    earlier.amount::DOUBLE AS previous_revenue,
    CASE WHEN previous_revenue > 0 THEN revenue / previous_revenue - 1 END AS growth,
    CASE WHEN this.whole > 0 THEN revenue / this.whole END AS revenue_share
FROM months AS this
LEFT JOIN months AS earlier
    ON earlier.category IS NOT DISTINCT FROM this.category AND earlier.sales_month + INTERVAL 1 MONTH = this.sales_month

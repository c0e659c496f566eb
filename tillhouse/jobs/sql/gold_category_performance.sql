-- uses: described_sales
SELECT transaction_date, category, sum(net_amount)::DOUBLE AS net_revenue, sum(quantity)::BIGINT AS units_sold
FROM described_sales
GROUP BY ALL

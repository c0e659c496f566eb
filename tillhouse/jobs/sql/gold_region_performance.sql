-- uses: described_sales
SELECT transaction_date, region, sum(net_amount)::DOUBLE AS net_revenue, count(*) AS transaction_count
FROM described_sales
GROUP BY ALL

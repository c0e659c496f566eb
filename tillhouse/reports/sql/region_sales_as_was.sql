-- uses: described_sales
WITH loads AS (
    SELECT store_id, region, ingestion_ts, ingestion_ts = min(ingestion_ts) OVER (PARTITION BY store_id) AS earliest
    FROM stores
    QUALIFY row_number() OVER (PARTITION BY store_id, ingestion_ts ORDER BY store_name DESC, region DESC) = 1
),
placed AS (
    SELECT transaction_date, net_amount, loads.region, sale.region AS current_region
    FROM described_sales AS sale JOIN loads USING (store_id)
    WHERE transaction_ts IS NOT NULL AND (earliest OR loads.ingestion_ts <= transaction_ts)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loads.ingestion_ts DESC) = 1
)
SELECT
    transaction_date,
    region,
    count(*) AS transaction_count,
    sum(net_amount)::DOUBLE AS net_revenue,
    count(*) FILTER (region IS DISTINCT FROM current_region) AS moved_count
FROM placed
GROUP BY ALL

-- uses: clean_sales
WITH first_loads AS (
    FROM pos_transactions QUALIFY ingestion_ts = min(ingestion_ts) OVER (PARTITION BY transaction_id)
),
states AS (
    SELECT *, true AS is_final FROM clean_sales
    UNION ALL
    (WITH pos_transactions AS (FROM first_loads) SELECT *, false FROM (${clean_sales}))
)
SELECT
    date_trunc('month', transaction_date)::DATE AS sales_month,
    store_id,
    count(*) FILTER (NOT is_final) AS first_count,
    count(*) FILTER (is_final) AS final_count,
    coalesce(sum(net_amount) FILTER (NOT is_final), 0)::DOUBLE AS first_revenue,
    coalesce(sum(net_amount) FILTER (is_final), 0)::DOUBLE AS final_revenue,
    coalesce(sum(if(is_final, net_amount, -net_amount)), 0)::DOUBLE AS restated_revenue
FROM states
GROUP BY ALL

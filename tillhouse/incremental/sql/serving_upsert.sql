-- uses: serving_load
WITH published AS (FROM pos_transactions WHERE ingestion_ts < TIMESTAMPTZ '2025-12-01 00:00:00+00'),
earlier AS (WITH pos_transactions AS (FROM published) FROM (${serving_load}))
SELECT
    transaction_date,
    entity AS store_id,
    CASE WHEN earlier.mart IS NULL THEN 'insert' WHEN later.mart IS NULL THEN 'delete' ELSE 'update' END AS action,
    earlier.transaction_count AS old_transaction_count,
    later.transaction_count AS new_transaction_count,
    earlier.net_revenue AS old_net_revenue,
    later.net_revenue AS new_net_revenue
FROM earlier FULL JOIN serving_load AS later USING (mart, transaction_date, entity)
WHERE mart = 'daily_store_sales' AND earlier IS DISTINCT FROM later

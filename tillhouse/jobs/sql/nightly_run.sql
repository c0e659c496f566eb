-- uses: bronze_transactions, bronze_products, bronze_stores, bronze_stage_run
WITH pos_transactions AS (FROM bronze_transactions),
products AS (FROM bronze_products),
stores AS (FROM bronze_stores),
marts AS MATERIALIZED (${gold_stage_run}),
gate AS (
    SELECT count(*) AS row_count FROM (${gold_daily_store_sales}) WHERE transaction_date = DATE '2026-01-31'
),
refused AS (SELECT DISTINCT mart, transaction_date, entity FROM (${serving_violations})),
figures (stage, metric, value) AS (
    SELECT 'bronze', table_name || '_rows', row_count FROM bronze_stage_run
    UNION ALL
    SELECT 'silver', name, value FROM (UNPIVOT (${silver_stage_run}) ON COLUMNS(*))
    UNION ALL
    SELECT 'gold', mart || '_rows', row_count FROM marts
    UNION ALL
    SELECT 'gate', 'previous_day_rows', row_count FROM gate
    UNION ALL
    SELECT 'serving', mart || '_held_back', (SELECT count(*) FROM refused WHERE refused.mart = marts.mart)
    FROM marts
    WHERE (SELECT row_count FROM gate) > 0
)
SELECT *, DATE '2026-02-01' AS run_date FROM figures

-- uses: bronze_transactions, bronze_products, bronze_stores
WITH pos_transactions AS (
    SELECT
        sale.* REPLACE (
            CASE
                WHEN landed_ts <= TIMESTAMPTZ '2026-01-21 02:00:00+00' THEN TIMESTAMPTZ '2026-01-21 02:00:00+00'
                ELSE ingestion_ts
            END AS ingestion_ts
        )
    FROM bronze_transactions AS sale JOIN pos_files ON source_file = file_path
    WHERE landed_ts <= ingestion_ts
),
products AS (FROM bronze_products),
stores AS (FROM bronze_stores)
SELECT mart, transaction_date, entity, transaction_count, units_sold, net_revenue::DOUBLE AS net_revenue
FROM (${mart_rows})

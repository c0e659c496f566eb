WITH records AS (SELECT * EXCLUDE (source_file, ingestion_ts, ingestion_date) FROM pos_transactions)
SELECT DISTINCT * FROM records WHERE transaction_id IS NOT NULL
UNION ALL
SELECT * FROM records WHERE transaction_id IS NULL

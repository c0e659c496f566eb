-- uses: csv_lines
SELECT
    cells[1] AS transaction_id,
    cells[2] AS store_id,
    cells[3] AS product_id,
    try_cast(regexp_extract(cells[4], '^[+-]?\d+$') AS INTEGER) AS quantity,
    try_cast(regexp_extract(cells[5], '^[-+.\deE]+$') AS DOUBLE) AS unit_price,
    try_cast(regexp_extract(cells[6], '^[+-]?\d+$') AS INTEGER) AS discount_pct,
    cells[7] AS transaction_ts,
    cells[8] AS payment_method,
    cells[9] AS customer_id,
    file_path AS source_file,
    TIMESTAMPTZ '2026-02-01 02:00:00+00' AS ingestion_ts,
    '2026-02-01' AS ingestion_date
FROM csv_lines
WHERE feed = 'transactions' AND position > 1

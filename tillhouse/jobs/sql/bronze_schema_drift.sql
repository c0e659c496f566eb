-- uses: csv_lines, sales_headers
SELECT
    cells[list_position(names, 'transaction_id')] AS transaction_id,
    cells[list_position(names, 'store_id')] AS store_id,
    cells[list_position(names, 'product_id')] AS product_id,
    try_cast(regexp_extract(cells[list_position(names, 'quantity')], '^[+-]?\d+$') AS INTEGER) AS quantity,
    try_cast(regexp_extract(cells[list_position(names, 'unit_price')], '^[-+.\deE]+$') AS DOUBLE) AS unit_price,
    try_cast(regexp_extract(cells[list_position(names, 'discount_pct')], '^[+-]?\d+$') AS INTEGER) AS discount_pct,
    cells[list_position(names, 'transaction_ts')] AS transaction_ts,
    cells[list_position(names, 'payment_method')] AS payment_method,
    cells[list_position(names, 'customer_id')] AS customer_id,
    cells[list_position(names, 'till_id')] AS till_id,
    file_path AS source_file
FROM csv_lines JOIN sales_headers USING (file_path)
WHERE feed = 'transactions' AND position > 1

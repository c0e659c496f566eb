-- uses: csv_lines, sales_headers
WITH compared AS (
    SELECT
        file_path,
        names,
        [
            'transaction_id', 'store_id', 'product_id', 'quantity', 'unit_price', 'discount_pct',
            'transaction_ts', 'payment_method', 'customer_id'
        ] AS declared,
        list_filter(declared, lambda name: NOT list_contains(names, name)) AS missing,
        list_filter(names, lambda name: NOT list_contains(declared, name)) AS extra
    FROM pos_files LEFT JOIN sales_headers USING (file_path)
)
SELECT
    file_path,
    CASE
        WHEN names IS NULL THEN 'empty'
        WHEN len(missing) > 0 THEN 'missing_columns'
        WHEN len(names) > 9 THEN 'extra_columns'
        WHEN names <> declared THEN 'reordered'
        ELSE 'ok'
    END AS status,
    coalesce(array_to_string(missing, ','), '') AS missing_names,
    coalesce(array_to_string(extra, ','), '') AS extra_names,
    (SELECT count(*) FROM csv_lines WHERE csv_lines.file_path = compared.file_path AND position > 1) AS data_lines
FROM compared

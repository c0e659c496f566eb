-- uses: csv_lines
SELECT
    file_path,
    line_no::INTEGER AS line_no,
    line AS raw_line,
    len(cells)::INTEGER AS cell_count,
    CASE
        WHEN cell_count < 9 THEN 'too_few_cells'
        WHEN cell_count > 9 THEN 'too_many_cells'
        WHEN cells[4] <> '' AND try_cast(regexp_extract(cells[4], '^[+-]?\d+$') AS INTEGER) IS NULL
            THEN 'bad_quantity'
        WHEN cells[5] <> '' AND try_cast(regexp_extract(cells[5], '^[-+.\deE]+$') AS DOUBLE) IS NULL
            THEN 'bad_unit_price'
        WHEN cells[6] <> '' AND try_cast(regexp_extract(cells[6], '^[+-]?\d+$') AS INTEGER) IS NULL
            THEN 'bad_discount_pct'
    END AS problem
FROM csv_lines
WHERE feed = 'transactions' AND position > 1 AND problem IS NOT NULL

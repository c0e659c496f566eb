-- Every non-blank line of the sales and store files with its cells; position 1 is the header.
WITH files AS (
    SELECT 'transactions' AS feed, * FROM pos_files
    UNION ALL
    SELECT 'stores', * FROM store_files
),
lines AS (
    SELECT feed, file_path, landed_ts, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS parts FROM files)
)
SELECT
    *,
    row_number() OVER (PARTITION BY feed, file_path ORDER BY line_no) AS position,
    list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
    ) AS cells
FROM lines
WHERE regexp_matches(line, '\S')

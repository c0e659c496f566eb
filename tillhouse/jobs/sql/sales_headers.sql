-- uses: csv_lines
SELECT file_path, list_transform(cells, lambda cell: lower(trim(coalesce(cell, '')))) AS names
FROM csv_lines
WHERE feed = 'transactions' AND position = 1

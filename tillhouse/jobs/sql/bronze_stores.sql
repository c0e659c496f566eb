-- uses: csv_lines
SELECT
    cells[1] AS store_id,
    cells[2] AS store_name,
    cells[3] AS region,
    cells[4] AS opened_date,
    TIMESTAMPTZ '2026-02-01 02:00:00+00' AS ingestion_ts
FROM csv_lines
WHERE feed = 'stores' AND position > 1

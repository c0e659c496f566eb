-- uses: bronze_transactions
WITH loads AS (
    SELECT file_path AS source_file, min(run_day) AS run_day
    FROM (SELECT *, unnest(['2026-01-11', '2026-01-21', '2026-02-01']) AS run_day FROM pos_files)
    WHERE landed_ts <= (run_day || ' 02:00:00+00')::TIMESTAMPTZ
    GROUP BY file_path
)
SELECT bronze_transactions.* REPLACE (
    (run_day || ' 02:00:00+00')::TIMESTAMPTZ AS ingestion_ts,
    run_day AS ingestion_date
)
FROM bronze_transactions JOIN loads USING (source_file)

-- uses: orphan_store_transactions
SELECT
    store_id,
    count(*) AS orphan_count,
    min(ingestion_ts) AS first_ingestion_ts,
    max(ingestion_ts) AS last_ingestion_ts,
    (
        SELECT CASE WHEN count(DISTINCT listed.store_id) = 1 THEN min(listed.store_id) END
        FROM stores AS listed
        WHERE upper(trim(listed.store_id, ' ')) = upper(trim(orphan.store_id, ' '))
    ) AS likely_store_id
FROM orphan_store_transactions AS orphan
GROUP BY store_id

WITH loads AS (
    SELECT *
    FROM stores
    WHERE store_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id, ingestion_ts ORDER BY store_name DESC, region DESC, opened_date DESC
    ) = 1
),
changes AS (
    SELECT *
    FROM loads
    WINDOW in_time AS (PARTITION BY store_id ORDER BY ingestion_ts)
    QUALIFY row_number() OVER in_time = 1
        OR store_name IS DISTINCT FROM lag(store_name) OVER in_time
        OR region IS DISTINCT FROM lag(region) OVER in_time
)
SELECT
    store_id,
    (row_number() OVER in_time)::INTEGER AS version_no,
    store_name,
    region,
    ingestion_ts AS valid_from,
    lead(ingestion_ts) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY store_id ORDER BY ingestion_ts)

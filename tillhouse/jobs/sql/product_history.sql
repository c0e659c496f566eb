WITH loads AS (
    SELECT *
    FROM products
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, ingestion_ts ORDER BY category DESC, unit_price DESC) = 1
),
changes AS (
    SELECT *
    FROM loads
    WINDOW in_time AS (PARTITION BY product_id ORDER BY ingestion_ts)
    QUALIFY row_number() OVER in_time = 1
        OR category IS DISTINCT FROM lag(category) OVER in_time
        OR unit_price IS DISTINCT FROM lag(unit_price) OVER in_time
)
SELECT
    product_id,
    (row_number() OVER in_time)::INTEGER AS version_no,
    category,
    unit_price,
    ingestion_ts AS valid_from,
    lead(ingestion_ts) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY product_id ORDER BY ingestion_ts)

WITH entries AS (
    SELECT unnest(json_extract(CASE WHEN json_valid(content) THEN content END, '$[*]')) AS entry FROM product_files
)
SELECT
    entry ->> 'product_id' AS product_id,
    entry ->> 'category' AS category,
    try_cast(regexp_extract(entry ->> 'unit_price', '^[-+.\deE]+$') AS DOUBLE) AS unit_price,
    TIMESTAMPTZ '2026-02-01 02:00:00+00' AS ingestion_ts
FROM entries
WHERE json_type(entry) = 'OBJECT'

SELECT
    'product_id' AS key_name,
    product_id AS key_value,
    ingestion_ts,
    count(DISTINCT (category, unit_price)) AS variants,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [category]) > 1 THEN 'category' END,
        CASE WHEN count(DISTINCT [unit_price]) > 1 THEN 'unit_price' END
    ) AS disputed_columns
FROM products
WHERE product_id IS NOT NULL
GROUP BY product_id, ingestion_ts
HAVING variants > 1
UNION ALL
SELECT
    'store_id',
    store_id,
    ingestion_ts,
    count(DISTINCT (store_name, region, opened_date)) AS variants,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [store_name]) > 1 THEN 'store_name' END,
        CASE WHEN count(DISTINCT [region]) > 1 THEN 'region' END,
        CASE WHEN count(DISTINCT [opened_date]) > 1 THEN 'opened_date' END
    )
FROM stores
WHERE store_id IS NOT NULL
GROUP BY store_id, ingestion_ts
HAVING variants > 1

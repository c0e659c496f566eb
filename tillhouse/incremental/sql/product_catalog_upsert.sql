-- uses: silver_products, bronze_products
WITH products AS (FROM bronze_products)
SELECT
    product_id,
    CASE WHEN delivered.product_id IS NULL THEN stored.category ELSE delivered.category END AS category,
    CASE WHEN delivered.product_id IS NULL THEN stored.unit_price ELSE delivered.unit_price END AS unit_price,
    stored.unit_price AS previous_price,
    CASE
        WHEN stored.product_id IS NULL THEN 'inserted'
        WHEN delivered.product_id IS NULL THEN 'not_delivered'
        WHEN (stored.category, stored.unit_price) IS DISTINCT FROM (delivered.category, delivered.unit_price)
            THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM silver_products AS stored FULL JOIN (${silver_products}) AS delivered USING (product_id)
WHERE product_id IS NOT NULL

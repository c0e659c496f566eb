-- uses: basket_products, product_pair_affinity
WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS partner
    FROM product_pair_affinity
    WHERE 20 * pair_baskets >= greatest(baskets_a, baskets_b)
),
reached (origin, product_id) AS (
    SELECT product_id, product_id FROM basket_products
    UNION
    SELECT origin, partner FROM reached JOIN links USING (product_id) WHERE origin < partner
)
SELECT
    product_id,
    min(origin) AS group_id,
    count(*) OVER (PARTITION BY min(origin)) AS group_size,
    (SELECT count(*) FROM links WHERE links.product_id = reached.product_id) AS link_count
FROM reached
GROUP BY product_id

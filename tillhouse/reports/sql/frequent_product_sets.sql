-- uses: basket_products
WITH RECURSIVE found (members, basket) AS (
    SELECT [product_id], basket FROM basket_products
    UNION ALL
    SELECT list_append(members, product_id) AS grown, basket
    FROM found JOIN basket_products USING (basket)
    WHERE product_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= 5
)
SELECT
    array_to_string(members, ',') AS product_ids,
    len(members)::INTEGER AS set_size,
    count(*) AS basket_count,
    count(*) / (SELECT max(basket) FROM basket_products) AS support
FROM found
WHERE len(members) >= 3
GROUP BY members

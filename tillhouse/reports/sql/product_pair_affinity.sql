-- uses: basket_products
WITH held AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM basket_products)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS pair_baskets,
    a.baskets AS baskets_a,
    b.baskets AS baskets_b,
    count(*) / a.baskets AS confidence_ab,
    count(*) / b.baskets AS confidence_ba,
    count(*) * (SELECT max(basket) FROM held) / (a.baskets * b.baskets) AS lift
FROM held AS a JOIN held AS b USING (basket)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 5

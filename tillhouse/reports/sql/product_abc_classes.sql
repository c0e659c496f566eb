-- uses: clean_sales, silver_products
WITH revenues AS (
    SELECT product_id, coalesce(sum(net_amount), 0) AS amount
    FROM clean_sales FULL JOIN silver_products USING (product_id)
    WHERE product_id IS NOT NULL
    GROUP BY product_id
),
ranked AS (
    SELECT
        *,
        row_number() OVER best AS position,
        sum(amount) OVER best AS through,
        sum(greatest(amount, 0)) OVER () AS earned
    FROM revenues
    WINDOW best AS (ORDER BY amount DESC, product_id)
)
SELECT
    product_id,
    amount::DOUBLE AS revenue,
    position,
    CASE WHEN amount > 0 THEN through::DOUBLE / earned::DOUBLE END AS cumulative_share,
    CASE
        WHEN amount <= 0 THEN 'D'
        WHEN through - amount < 0.8 * earned THEN 'A'
        WHEN through - amount < 0.95 * earned THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked

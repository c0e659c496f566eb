-- uses: latest_versions, sale_times, silver_products
-- The clean sales with decimal amounts, for exact sums.
WITH priced AS (
    SELECT
        sale.* REPLACE (
            CASE
                WHEN isfinite(sale.unit_price) THEN sale.unit_price
                WHEN isfinite(product.unit_price) THEN product.unit_price
            END AS unit_price
        )
    FROM latest_versions AS sale LEFT JOIN silver_products AS product USING (product_id)
    WHERE quantity > 0 AND product_id IS NOT NULL AND store_id IN (SELECT store_id FROM stores)
)
SELECT
    priced.* REPLACE (timezone('UTC', sale_time) AS transaction_ts, coalesce(customer_id, 'GUEST') AS customer_id),
    quantity * unit_price AS gross_amount,
    round(unit_price::VARCHAR::DECIMAL(38, 10) * quantity * (100 - discount_pct::BIGINT) * 0.01, 2) AS net_amount,
    sale_time::DATE AS transaction_date
FROM priced LEFT JOIN sale_times USING (transaction_ts)

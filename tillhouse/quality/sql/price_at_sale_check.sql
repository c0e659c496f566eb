-- uses: sales_with_price_origin, product_history
SELECT
    transaction_id,
    store_id,
    product_id,
    sale.unit_price,
    listed.unit_price AS list_price,
    sale.unit_price / nullif(list_price, 0) - 1 AS deviation,
    lacked_price AS backfilled
FROM sales_with_price_origin AS sale JOIN product_history AS listed USING (product_id)
WHERE valid_from <= transaction_ts
    AND (valid_to IS NULL OR transaction_ts < valid_to)
    AND list_price > 0
    AND 10 * abs(
        try_cast(sale.unit_price::VARCHAR AS DECIMAL(34, 16)) - try_cast(list_price::VARCHAR AS DECIMAL(34, 16))
    ) > try_cast(list_price::VARCHAR AS DECIMAL(34, 16))

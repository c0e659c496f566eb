-- uses: sales_with_price_origin
SELECT
    product_id,
    in_catalogue,
    count(*) AS transaction_count,
    count(unit_price) FILTER (lacked_price) AS backfilled_count,
    count(*) FILTER (unit_price IS NULL) AS unpriced_count,
    coalesce(sum(net_amount) FILTER (lacked_price), 0)::DOUBLE AS backfilled_revenue
FROM (SELECT *, (product_id IN (SELECT product_id FROM products)) IS TRUE AS in_catalogue FROM sales_with_price_origin)
GROUP BY product_id, in_catalogue
HAVING bool_or(lacked_price) OR NOT in_catalogue

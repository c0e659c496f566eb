-- uses: sale_times
SELECT
    make_timestamp(epoch_us(ingestion_ts))::DATE AS load_date,
    store_id,
    count(*) AS row_count,
    count(*) FILTER (transaction_id IS NULL) AS null_id,
    count(*) FILTER (coalesce(quantity, 0) <= 0) AS bad_quantity,
    count(*) FILTER (product_id IS NULL) AS null_product,
    count(product_id) FILTER ((product_id IN (SELECT product_id FROM products)) IS NOT TRUE) AS unknown_product,
    count(store_id) FILTER ((store_id IN (SELECT store_id FROM stores)) IS NOT TRUE) AS unknown_store,
    count(*) FILTER (isfinite(unit_price) IS NOT TRUE) AS missing_price,
    count(*) FILTER ((discount_pct BETWEEN 0 AND 100) IS NOT TRUE) AS bad_discount,
    count(*) FILTER (sale_time IS NULL) AS bad_time
FROM pos_transactions LEFT JOIN sale_times USING (transaction_ts)
GROUP BY load_date, store_id

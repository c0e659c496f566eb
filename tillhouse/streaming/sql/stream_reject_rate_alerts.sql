SELECT
    make_timestamp(epoch_us(ingestion_ts))::DATE AS load_date,
    store_id,
    count(*) AS row_count,
    count(*) FILTER (transaction_id || store_id || product_id IS NULL OR coalesce(quantity, 0) <= 0) AS invalid_count,
    invalid_count / row_count AS invalid_share
FROM pos_transactions
GROUP BY load_date, store_id
HAVING invalid_count >= 3 AND 10 * invalid_count > row_count

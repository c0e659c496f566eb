SELECT *
FROM pos_transactions
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY ingestion_ts DESC, store_id DESC, product_id DESC, quantity DESC, unit_price DESC, discount_pct DESC,
        transaction_ts DESC, payment_method DESC, customer_id DESC, source_file DESC, ingestion_date DESC
) = 1

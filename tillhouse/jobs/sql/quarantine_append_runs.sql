WITH seen AS (
    SELECT *
    FROM (SELECT *, unnest([DATE '2025-05-01', DATE '2025-09-01', DATE '2026-01-01']) AS run_date FROM pos_transactions)
    WHERE make_timestamp(epoch_us(ingestion_ts))::DATE <= run_date
    QUALIFY transaction_id IS NULL OR row_number() OVER (
        PARTITION BY run_date, transaction_id
        ORDER BY ingestion_ts DESC, store_id DESC, product_id DESC, quantity DESC, unit_price DESC, discount_pct DESC,
            transaction_ts DESC, payment_method DESC, customer_id DESC, source_file DESC, ingestion_date DESC
    ) = 1
),
judged AS (
    SELECT
        *,
        concat_ws(
            ',',
            CASE WHEN transaction_id IS NULL THEN 'null_id' END,
            CASE WHEN quantity IS NULL THEN 'null_quantity' WHEN quantity <= 0 THEN 'non_positive_quantity' END,
            CASE WHEN store_id IS NULL THEN 'null_store' END,
            CASE WHEN product_id IS NULL THEN 'null_product' END
        ) AS broken
    FROM seen
)
SELECT
    * EXCLUDE (run_date, broken),
    'invalid_quantity_or_null_key' AS rejection_reason,
    run_date,
    CASE WHEN run_date > DATE '2025-05-01' THEN broken END AS failed_rules
FROM judged
WHERE broken <> ''

WITH copies AS (
    SELECT
        transaction_id,
        ingestion_ts,
        (store_id, product_id, quantity, unit_price, discount_pct, transaction_ts, payment_method, customer_id)
            AS payload,
        ingestion_ts = max(ingestion_ts) OVER (PARTITION BY transaction_id) AS in_last_load
    FROM pos_transactions
    WHERE transaction_id IS NOT NULL
)
SELECT
    transaction_id,
    count(*) AS deliveries,
    count(DISTINCT payload) AS distinct_payloads,
    min(ingestion_ts) AS first_ingestion_ts,
    max(ingestion_ts) AS last_ingestion_ts,
    CASE
        WHEN count(DISTINCT payload) FILTER (in_last_load) > 1 THEN 'conflict'
        WHEN distinct_payloads > 1 THEN 'corrected'
        ELSE 'resent'
    END AS kind
FROM copies
GROUP BY transaction_id
HAVING deliveries > 1

WITH counted AS (
    SELECT column_name, text, number, count(*) AS held
    FROM pos_transactions, LATERAL (
        VALUES
            ('transaction_id', transaction_id, NULL::DOUBLE),
            ('store_id', store_id, NULL),
            ('product_id', product_id, NULL),
            ('quantity', NULL, quantity),
            ('unit_price', NULL, unit_price),
            ('discount_pct', NULL, discount_pct),
            ('transaction_ts', transaction_ts, NULL),
            ('payment_method', payment_method, NULL),
            ('customer_id', customer_id, NULL)
    ) AS cells (column_name, text, number)
    WHERE text IS NOT NULL OR number IS NOT NULL
    GROUP BY ALL
)
SELECT
    column_name,
    (SELECT count(*) FROM pos_transactions) AS row_count,
    (SELECT count(*) FROM pos_transactions) - coalesce(sum(held), 0)::BIGINT AS null_count,
    count(held) AS distinct_count,
    coalesce(max(held), 0) AS top_count,
    first(text ORDER BY held DESC, text) AS top_value,
    max(length(text))::INTEGER AS max_length,
    min(number) FILTER (isfinite(number)) AS min_number,
    max(number) FILTER (isfinite(number)) AS max_number
FROM unnest([
    'transaction_id', 'store_id', 'product_id', 'quantity', 'unit_price', 'discount_pct',
    'transaction_ts', 'payment_method', 'customer_id'
]) AS profiled (column_name)
LEFT JOIN counted USING (column_name)
GROUP BY column_name

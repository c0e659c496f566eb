-- uses: clean_sales
-- Medians are taken over whole cents, whose halves and quarters a double holds exactly.
WITH days AS (
    SELECT transaction_date, store_id, (sum(net_amount) * 100)::DOUBLE AS cents
    FROM clean_sales
    WHERE transaction_date IS NOT NULL AND net_amount IS NOT NULL
    GROUP BY ALL
),
baselines AS (
    SELECT
        today.*,
        earlier.cents AS earlier_cents,
        median(earlier.cents) OVER (PARTITION BY store_id, today.transaction_date) AS usual
    FROM days AS today JOIN days AS earlier USING (store_id)
    WHERE today.transaction_date - earlier.transaction_date BETWEEN 7 AND 91
        AND (today.transaction_date - earlier.transaction_date) % 7 = 0
),
spreads AS (
    SELECT transaction_date, store_id, cents, usual, count(*) AS days, median(abs(earlier_cents - usual)) AS spread
    FROM baselines
    GROUP BY ALL
)
SELECT
    transaction_date,
    store_id,
    cents / 100 AS net_revenue,
    days::INTEGER AS baseline_days,
    usual / 100 AS baseline_median,
    spread / 100 AS baseline_mad,
    (cents - usual) / spread AS score
FROM spreads
WHERE days >= 8 AND spread > 0 AND abs(cents - usual) > 8 * spread

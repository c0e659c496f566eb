-- uses: described_sales, silver_stores
SELECT
    transaction_id,
    coalesce(strftime(transaction_date, '%Y%m%d')::INTEGER, -1) AS date_key,
    isodow(transaction_date)::INTEGER AS iso_weekday,
    store_id,
    store_name,
    silver_stores.region,
    product_id,
    coalesce(product_id IN (SELECT product_id FROM products), false) AS product_known,
    category,
    customer_id,
    quantity,
    net_amount::DOUBLE AS net_amount
FROM described_sales JOIN silver_stores USING (store_id)

-- uses: bronze_transactions, bronze_products, bronze_stores
WITH pos_transactions AS (FROM bronze_transactions), products AS (FROM bronze_products), stores AS (FROM bronze_stores)
SELECT mart, transaction_date, entity, transaction_count, units_sold, net_revenue::DOUBLE AS net_revenue
FROM (${mart_rows})

-- uses: clean_sales, latest_versions
SELECT clean_sales.*, isfinite(delivered.unit_price) IS NOT TRUE AS lacked_price
FROM clean_sales JOIN latest_versions AS delivered USING (transaction_id)

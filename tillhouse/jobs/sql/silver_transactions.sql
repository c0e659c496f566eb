-- uses: clean_sales
SELECT * REPLACE (net_amount::DOUBLE AS net_amount) FROM clean_sales

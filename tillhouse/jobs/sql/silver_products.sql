SELECT *
FROM products
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingestion_ts DESC, category DESC, unit_price DESC) = 1

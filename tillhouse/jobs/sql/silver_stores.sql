SELECT *
FROM stores
QUALIFY row_number() OVER (
    PARTITION BY store_id ORDER BY ingestion_ts DESC, store_name DESC, region DESC, opened_date DESC
) = 1

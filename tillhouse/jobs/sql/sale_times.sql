-- Each readable text of a sale time with the UTC time that it stands for.
WITH parts AS (
    SELECT
        transaction_ts,
        regexp_extract(
            transaction_ts,
            '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?)(?:Z|([+-])(\d\d):?(\d\d)?)?$',
            ['clock', 'sign', 'hours', 'minutes']
        ) AS part
    FROM (SELECT DISTINCT transaction_ts FROM pos_transactions WHERE transaction_ts NOT LIKE '0000%')
)
SELECT
    transaction_ts,
    try_cast(part.clock AS TIMESTAMP)
        - to_hours(coalesce(try_cast(part.sign || '0' || part.hours AS INTEGER), 0))
        - to_minutes(coalesce(try_cast(part.sign || '0' || part.minutes AS INTEGER), 0)) AS sale_time
FROM parts
WHERE sale_time IS NOT NULL

SELECT
    stock_code,
    batch_date AS valid_from,
    lead(batch_date) OVER (PARTITION BY stock_code ORDER BY since) AS valid_to,
    unit_price
FROM (
    SELECT *
    FROM product_steps
    WINDOW in_time AS (PARTITION BY stock_code ORDER BY since)
    QUALIFY row_number() OVER in_time = 1
        OR unit_price IS DISTINCT FROM lag(unit_price) OVER in_time
)

WITH priced_periods AS (
    SELECT
        stock_code,
        since,
        lead(since, 1, DATE 'infinity') OVER (PARTITION BY stock_code ORDER BY since) AS until,
        unit_price
    FROM product_steps
    QUALIFY unit_price IS NOT NULL
),
bookings AS (
    SELECT
        stock_code,
        arrived,
        greatest(arrived, min(since)) AS booked_date,
        arg_min(unit_price, since) AS unit_price
    FROM (SELECT DISTINCT stock_code, file_hour::DATE AS arrived FROM order_lines)
    JOIN priced_periods USING (stock_code)
    WHERE arrived < until
    GROUP BY stock_code, arrived
)
SELECT
    line.*,
    CASE
        WHEN booked_date IS NULL THEN 'waiting'
        WHEN booked_date = arrived THEN 'direct'
        ELSE 'released'
    END AS status,
    booked_date,
    unit_price
FROM order_lines AS line
LEFT JOIN bookings ON bookings.stock_code = line.stock_code AND arrived = file_hour::DATE

SELECT
    *,
    row_number() OVER (
        PARTITION BY year, month ORDER BY unit_price DESC, stock_code
    )::INTEGER AS rank
FROM (
    SELECT
        year(invoice_date)::INTEGER AS year,
        month(invoice_date)::INTEGER AS month,
        stock_code,
        max(unit_price) AS unit_price
    FROM priced_lines
    WHERE invoice_date IS NOT NULL AND unit_price IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank <= 3

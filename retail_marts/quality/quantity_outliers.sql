WITH sales AS (
    SELECT *, median(quantity) OVER product::DOUBLE AS median_quantity
    FROM order_lines
    WHERE quantity > 0 AND stock_code IS NOT NULL
    WINDOW product AS (PARTITION BY stock_code)
    QUALIFY count(*) OVER product >= 20
)
SELECT
    invoice_no,
    stock_code,
    quantity,
    invoice_date,
    median_quantity,
    median(abs(quantity - median_quantity)) OVER (PARTITION BY stock_code) AS median_deviation
FROM sales
QUALIFY quantity - median_quantity > 20 * greatest(median_deviation, 1)

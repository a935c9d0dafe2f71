WITH on_time AS (
    SELECT *
    FROM order_lines
    WHERE file_hour BETWEEN invoice_date AND invoice_date + INTERVAL 48 HOUR
)
SELECT
    customer_id,
    stock_code,
    sale.quantity,
    sale.invoice_no AS sale_invoice_no,
    sale.invoice_date AS sale_date,
    undo.invoice_no AS cancel_invoice_no,
    undo.invoice_date AS cancel_date
FROM on_time AS sale JOIN on_time AS undo USING (customer_id, stock_code)
WHERE sale.quantity > 0
    AND undo.quantity = -sale.quantity::BIGINT
    AND undo.invoice_date BETWEEN sale.invoice_date AND sale.invoice_date + INTERVAL 60 MINUTE

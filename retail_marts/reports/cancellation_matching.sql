SELECT
    undo.invoice_no,
    undo.stock_code,
    undo.quantity,
    undo.invoice_date,
    undo.customer_id,
    sale.invoice_no AS sale_invoice_no,
    sale.quantity AS sale_quantity,
    sale.invoice_date AS sale_date
FROM (SELECT *, row_number() OVER () AS line FROM order_lines WHERE quantity < 0) AS undo
LEFT JOIN (SELECT * FROM order_lines WHERE quantity > 0) AS sale
    ON sale.customer_id = undo.customer_id
    AND sale.stock_code = undo.stock_code
    AND sale.invoice_date <= undo.invoice_date
QUALIFY 1 = row_number() OVER (
    PARTITION BY line
    ORDER BY sale.invoice_date DESC, sale.quantity DESC, sale.invoice_no NULLS LAST
)

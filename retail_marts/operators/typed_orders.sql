SELECT invoice_no, stock_code, quantity, invoice_date, customer_id, file_hour
FROM order_lines

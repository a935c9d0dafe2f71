SELECT
    invoice_no,
    stock_code,
    quantity,
    invoice_date,
    customer_id,
    min(file_hour) AS first_file_hour
FROM orders_raw
GROUP BY ALL

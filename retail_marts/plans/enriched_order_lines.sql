SELECT
    invoice_no,
    stock_code,
    quantity,
    invoice_date,
    customer_id,
    description,
    unit_price,
    country,
    quantity * unit_price AS revenue
FROM lines
